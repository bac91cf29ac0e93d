"""The two roster rule sets, kept as configuration.

The cleanup rules compare text ignoring case and trailing spaces, keep an
empty secondary payer and look providers up by first and last name.  The
enrollment rules compare exactly, drop blank MRNs and empty secondary payers
and look providers up by full name.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RosterRules:
    ignore_case: bool
    primary_prefix: str
    secondary_terms: tuple[str, ...]
    drop_empty_secondary: bool
    drop_blank_mrn: bool
    email_prefix: str
    email_domain: str = "example.org"
    tertiary_terms: tuple[str, ...] = field(default_factory=tuple)


# Payers the outreach cleanup cannot bill alongside Medicare, as written in its rules.
CLEANUP_SECONDARY_TERMS = ("Tricare", "ChampVA", "Medicaid", "BCBS of South Carolina")

# Payers the enrollment program cannot bill alongside Medicare, as written in its rules.
ENROLLMENT_SECONDARY_TERMS = ("TRICARE", "ChampVA", "MEDICAID", "BLUE CROSS BLUE SHIELD SC")

CLEANUP = RosterRules(
    ignore_case=True,
    primary_prefix="Medicare",
    secondary_terms=CLEANUP_SECONDARY_TERMS,
    drop_empty_secondary=False,
    drop_blank_mrn=False,
    email_prefix="mockdata",
    tertiary_terms=CLEANUP_SECONDARY_TERMS,
)

ENROLLMENT = RosterRules(
    ignore_case=False,
    primary_prefix="MEDICARE",
    secondary_terms=ENROLLMENT_SECONDARY_TERMS,
    drop_empty_secondary=True,
    drop_blank_mrn=True,
    email_prefix="enroll",
)
