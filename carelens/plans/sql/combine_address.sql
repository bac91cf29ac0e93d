-- Address lines joined with CR LF, NULL taken as empty.
SELECT row_seq, coalesce(address_line1, '') || chr(13) || chr(10) || coalesce(address_line2, '') AS combined_address
FROM patient_roster
