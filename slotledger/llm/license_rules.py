"""License sentence patterns and the rules that map sentence sequences to licenses."""

from __future__ import annotations

from dataclasses import dataclass

# License categories, ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    "reserved",
    "restricted",
    "copyleft",
    "permissive",
    "public_domain",
)

# Prefilter: only sentences containing one of these keywords are scanned.
KEYWORD_PATTERN = (
    "(?i)licen[cs]|copyright|rights reserved|permission|redistribut|warrant|endorse|advertising"
    r"|public domain|creative commons|cc[ -]?(?:by|0)|gpl|apache|(?:ed|ble) under"
)

# Maps spelling and name variants to the canonical forms used in the sentence patterns below.
SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    r"\b(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"\b(?:gnu )?affero general public license": "agpl",
    r"\b(?:gnu )?general public license": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"\bmozilla public license": "mpl",
    r"\bcreative commons attribution": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:atives|s)\b": "nd",
    r"(?: version | ver | v ?|(?<=pl)v)(?=\d)": " ",
}

_LICENSED_UNDER_PATTERN = (
    "(?:(?<!not |never |no longer )(?:licensed|released|distributed|available|published) under"
    "|modify it under|subject to|license identifier|(?<=license |0 |mit )or|^license)"
    " (?:the terms of )?(?:the |an? )?"
)
_FSF_PATTERN = (
    "(?: license)?(?: as published by the free software foundation)?(?: either)?"
)

# Maps each sentence ID to a regex over normalized text, where version 2.0 appears as "2 0".
SENTENCE_PATTERNS = {
    "reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": "software is provided (?:by .{1,80} )?as is",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:is in|placed in|released into|dedicated to) the public domain",
    "later_version": "any later version|(?<=[0-9] )or later",
    "mit": f"{_LICENSED_UNDER_PATTERN}mit",
    "isc": f"{_LICENSED_UNDER_PATTERN}isc",
    "bsd_2": f"{_LICENSED_UNDER_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3": f"{_LICENSED_UNDER_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache_2": f"{_LICENSED_UNDER_PATTERN}apache(?: software)?(?: license)? 2|^apache license 2 0 january 2004",
    "mpl_2": f"{_LICENSED_UNDER_PATTERN}mpl 2|^mpl 2 0",
    "gpl_2": f"{_LICENSED_UNDER_PATTERN}gpl{_FSF_PATTERN} 2|^gpl 2 june 1991",
    "gpl_3": f"{_LICENSED_UNDER_PATTERN}gpl{_FSF_PATTERN} 3|^gpl 3 29 june 2007",
    "lgpl_2_1": f"{_LICENSED_UNDER_PATTERN}lgpl{_FSF_PATTERN} 2 1|^lgpl 2 1 february 1999",
    "lgpl_3": f"{_LICENSED_UNDER_PATTERN}lgpl{_FSF_PATTERN} 3|^lgpl 3 29 june 2007",
    "agpl_3": f"{_LICENSED_UNDER_PATTERN}agpl{_FSF_PATTERN} 3",
    "cc0": f"{_LICENSED_UNDER_PATTERN}(?:cc0|creative commons zero)|^cc0 1 0 universal",
}

# Maps each Creative Commons attribution license (conditions and version) to its category.
_CREATIVE_COMMONS = {
    (f"cc by {conditions} {version}".replace("  ", " ")): category
    for conditions, category in {
        "": "permissive",
        "sa": "copyleft",
        "nd": "restricted",
        "nc": "restricted",
        "nc sa": "restricted",
        "nc nd": "restricted",
    }.items()
    for version in (2, 3, 4)
}
SENTENCE_PATTERNS |= {
    name.replace(" ", "_"): f"{_LICENSED_UNDER_PATTERN}{name} 0"
    for name in _CREATIVE_COMMONS
}


@dataclass(frozen=True)
class LicenseRule:
    """Identifies a license by the ordered IDs in ``sentences``; a ``?`` suffix means optional."""

    license: str
    terms: str
    sentences: str

    @property
    def pattern(self) -> str:
        """Regex matching this rule in a string of sentence IDs, each followed by a space."""
        parts = (name.partition("?") for name in self.sentences.split())
        return r"(?<!\S)" + "".join(
            f"(?:{name} ){optional}" for name, optional, _ in parts
        )


# Licenses use SPDX identifiers. A copyright line before a grant usually says "all rights
# reserved"; the rules consume it, so it is only reported when it appears on its own.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "reserved? bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "reserved? bsd_grant bsd_source bsd_binary as_is?"
    ),
    LicenseRule("MIT", "permissive", "reserved? mit_grant mit_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "reserved? mit_grant as_is"),
    LicenseRule("ISC", "permissive", "reserved? isc_grant as_is"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant dedication"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "reserved? agpl_3 later_version"),
    LicenseRule("AGPL-3.0-only", "copyleft", "reserved? agpl_3"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "reserved? gpl_2 later_version"),
    LicenseRule("GPL-2.0-only", "copyleft", "reserved? gpl_2"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "reserved? gpl_3 later_version"),
    LicenseRule("GPL-3.0-only", "copyleft", "reserved? gpl_3"),
    LicenseRule("LGPL-2.1-or-later", "copyleft", "reserved? lgpl_2_1 later_version"),
    LicenseRule("LGPL-2.1-only", "copyleft", "reserved? lgpl_2_1"),
    LicenseRule("LGPL-3.0-or-later", "copyleft", "reserved? lgpl_3 later_version"),
    LicenseRule("LGPL-3.0-only", "copyleft", "reserved? lgpl_3"),
    LicenseRule("MPL-2.0", "copyleft", "reserved? mpl_2"),
    LicenseRule("Apache-2.0", "permissive", "reserved? apache_2"),
    LicenseRule("BSD-3-Clause", "permissive", "reserved? bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "reserved? bsd_2"),
    LicenseRule("MIT", "permissive", "reserved? mit"),
    LicenseRule("ISC", "permissive", "reserved? isc"),
    *(
        LicenseRule(
            f"{name.upper().replace(' ', '-')}.0", category, name.replace(" ", "_")
        )
        for name, category in _CREATIVE_COMMONS.items()
    ),
    LicenseRule("CC0-1.0", "public_domain", "cc0"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "reserved"),
)
