"""Sentence patterns for the licence scanner, and the rules that map sentence sequences to licences."""

from typing import NamedTuple

# Patterns match normalised sentences: lower-case words and version numbers separated by single spaces, with one
# spelling of "license" and without the word "version".
_GRANT = (
    r"(?:(?:licensed|released|distributed|published|provided|available|shared|offered|modify it) under"
    r"|governed by|subject to|spdx license identifier|^license)(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_GPL, _LGPL, _AGPL = (
    rf"(?:gnu )?(?:{qualifier}general public license|{prefix}gpl)"
    for qualifier, prefix in [("", ""), ("(?:lesser|library) ", "l"), ("affero ", "a")]
)
_BY_FSF = r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
_CC_BY = r"(?:cc by|creative commons (?:attribution|by))"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv(?:ative)?s)"

# Patterns keyed by sentence id. A sentence is assigned the id of the first pattern found in it.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|available) under",
    "apache_2": _GRANT + r"apache (?:software )?(?:license )?2\b",
    "asf_notice": r"licensed to the apache software foundation",
    "asf_grant": r"asf licenses this file to you under the apache license 2\b",
    "agpl_3": _GRANT + _AGPL + _BY_FSF + r" 3\b",
    "lgpl_3": _GRANT + _LGPL + _BY_FSF + r" 3\b",
    "lgpl_2_1": _GRANT + _LGPL + _BY_FSF + r" 2\.1\b",
    "gpl_3": _GRANT + _GPL + _BY_FSF + r" 3\b",
    "gpl_2": _GRANT + _GPL + _BY_FSF + r" 2\b",
    "gpl": _GRANT + _GPL + r"\b",
    "mpl_2": _GRANT + r"(?:mozilla public license|mpl) 2\b",
    "epl_2": _GRANT + r"(?:eclipse public license|epl) 2\b",
    "cc_by_nc_sa": _GRANT + _CC_BY + _NC + _SA + r" 4\b",
    "cc_by_nc_nd": _GRANT + _CC_BY + _NC + _ND + r" 4\b",
    "cc_by_nc": _GRANT + _CC_BY + _NC + r" 4\b",
    "cc_by_sa": _GRANT + _CC_BY + _SA + r" 4\b",
    "cc_by_sa_3": _GRANT + _CC_BY + _SA + r" 3\b",
    "cc_by_nd": _GRANT + _CC_BY + _ND + r" 4\b",
    "cc_by": _GRANT + _CC_BY + r" 4\b",
    "cc_by_3": _GRANT + _CC_BY + r" 3\b",
    "cc_other_nc": _GRANT + _CC_BY + _NC + r"\b",
    "cc_zero": _GRANT + r"(?:creative commons )?(?:cc0|zero)\b",
    "mit_name": _GRANT + r"mit(?: license|$)",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc_name": _GRANT + r"isc(?: license|$)",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_3_name": _GRANT + r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2_name": _GRANT + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software without",
    "unlicense": r"this is free and unencumbered software released into the public domain|"
    + _GRANT
    + r"unlicense\b",
    "public_domain": r"(?:released|placed|dedicated|work is) (?:in|into|to) the public domain",
    "rights_reserved": r"\ball rights (?:are )?reserved\b",
    "as_is": r"(?:is provided|distributed on an) .{0,80}\bas is\b",
    "copyright": r"^copyright (?:c )?\d{4}\b",
    "other_grant": r"\blicensed under\b|\b(?:released|distributed|available) under .{0,80}license\b|spdx license",
}
# Prefilter: every known sentence contains one of these, so texts and sentences without any can be skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "under",
    "governed",
    "subject",
    "permission",
    "redistribution",
    "advertising",
    "endorse",
    "domain",
    "reserved",
    "provided",
    "distributed",
)
# Licence categories, from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "unknown",
    "copyleft",
    "permissive",
    "public_domain",
)


class LicenseRule(NamedTuple):
    """A rule that matches when `sentences` occur consecutively, ignoring unrecognised sentences between them."""

    license: str
    category: str
    sentences: str


# Licences are named by SPDX identifier. Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_name"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_name"),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition"),
    LicenseRule("MIT", "permissive", "mit_name"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_name"),
    LicenseRule("Apache-2.0", "permissive", "asf_notice asf_grant"),
    LicenseRule("Apache-2.0", "permissive", "apache_2"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl_3"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl_3"),
    LicenseRule("LGPL-2.1", "copyleft", "lgpl_2_1"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2"),
    LicenseRule("GPL-1.0-or-later", "copyleft", "gpl"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2"),
    LicenseRule("EPL-2.0", "copyleft", "epl_2"),
    LicenseRule("CC-BY-NC-SA-4.0", "non_commercial", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND-4.0", "non_commercial", "cc_by_nc_nd"),
    LicenseRule("CC-BY-NC-4.0", "non_commercial", "cc_by_nc"),
    LicenseRule("LicenseRef-CC-NonCommercial", "non_commercial", "cc_other_nc"),
    LicenseRule("CC-BY-ND-4.0", "no_derivatives", "cc_by_nd"),
    LicenseRule("CC-BY-SA-4.0", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY-SA-3.0", "copyleft", "cc_by_sa_3"),
    LicenseRule("CC-BY-4.0", "permissive", "cc_by"),
    LicenseRule("CC-BY-3.0", "permissive", "cc_by_3"),
    LicenseRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-Unknown", "unknown", "bsd_grant"),
    LicenseRule("LicenseRef-Unknown", "unknown", "mit_grant"),
    LicenseRule("LicenseRef-Unknown", "unknown", "isc_grant"),
    LicenseRule("LicenseRef-Unknown", "unknown", "other_grant"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights_reserved"),
)
# Sentences that typically open a notice. Directly before a grant, they count as part of it and add no restriction.
PREAMBLE = ("copyright", "rights_reserved")
