"""Patterns for known licence sentences, and the rules that map sequences of them to licences.

Sentence patterns apply to normalised text: lower case, American spelling, and single spaces between
runs of letters and digits, so that "Version 2.0" becomes "version 2 0". Licences use their SPDX names,
without a version for Creative Commons and where a notice gives none.
"""

_GRANT_PREFIX = (
    r"(?<!not )(?<!never )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided|offered|modify it) (?:\w+ ){0,4}?under"
    r"|(?:covered|governed) by|subject to(?= the terms)|license(?: identifier)?)"
    r"(?: the terms(?: and conditions)? of)? (?:the |an? )?"
)
_GNU_VERSION_PREFIX = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_GPL = r"(?:gnu )?(?:general public license|gpl)(?: gpl)?"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: lgpl)?"
_AGPL = r"(?:gnu )?(?:affero general public license|agpl)(?: agpl)?"
_CC = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"

# Sentences that grant a licence by name. Each is also a single-sentence rule, identified by the licence name.
# When several patterns match at the same position, the first listed wins, so more specific patterns come first.
GRANT_PATTERNS = {
    "AGPL-3.0": rf"{_GRANT_PREFIX}{_AGPL}(?:{_GNU_VERSION_PREFIX}3)?",
    "Apache-2.0": rf"{_GRANT_PREFIX}apache (?:software )?(?:license )?(?:version |v ?)?2",
    "BSD-2-Clause": rf"{_GRANT_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": rf"{_GRANT_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "CC-BY-NC-ND": rf"{_GRANT_PREFIX}{_CC}{_NC}{_ND}",
    "CC-BY-NC-SA": rf"{_GRANT_PREFIX}{_CC}{_NC}{_SA}",
    "CC-BY-NC": rf"{_GRANT_PREFIX}{_CC}{_NC}",
    "CC-BY-ND": rf"{_GRANT_PREFIX}{_CC}{_ND}",
    "CC-BY-SA": rf"{_GRANT_PREFIX}{_CC}{_SA}",
    "CC-BY": rf"{_GRANT_PREFIX}{_CC}",
    "CC0-1.0": rf"{_GRANT_PREFIX}(?:cc0|creative commons (?:cc0|zero))",
    "GPL-2.0": rf"{_GRANT_PREFIX}{_GPL}{_GNU_VERSION_PREFIX}2",
    "GPL-3.0": rf"{_GRANT_PREFIX}{_GPL}{_GNU_VERSION_PREFIX}3",
    "GPL": rf"{_GRANT_PREFIX}{_GPL}",
    "ISC": rf"{_GRANT_PREFIX}isc",
    "LGPL-2.1": rf"{_GRANT_PREFIX}{_LGPL}{_GNU_VERSION_PREFIX}2 1",
    "LGPL-3.0": rf"{_GRANT_PREFIX}{_LGPL}{_GNU_VERSION_PREFIX}3",
    "LGPL": rf"{_GRANT_PREFIX}{_LGPL}",
    "MIT": rf"{_GRANT_PREFIX}mit",
    "MPL-2.0": rf"{_GRANT_PREFIX}(?:mozilla public license|mpl) ?(?:version |v ?)?2",
    "Unlicense": rf"{_GRANT_PREFIX}unlicense|this is free and unencumbered software released into the public domain",
}

# Sentences from the licence texts themselves, and common notices.
CLAUSE_PATTERNS = {
    "all-rights-reserved": r"all rights reserved",
    "as-is": r"software is provided (?:by (?:\w+ ){1,8}?)?as is",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "mit-notice": r"the above copyright notice and this permission notice (?:\w+ ){0,5}?shall be included",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "public-domain": r"(?:dedicated to|released into|placed in|work is in) the public domain",
}

SENTENCE_PATTERNS = GRANT_PATTERNS | CLAUSE_PATTERNS

# Prefilter: every sentence above contains one of these in lower case, so other sentences can skip regex matching.
KEYWORDS = "covered domain governed licen permission redistribut right software terms under".split()

# Each rule is a licence and its sentences in order. Rules apply top to bottom and consume the sentences that
# they match, so a three-clause text is not also reported as the two-clause licence that it contains.
LICENCE_RULES = (
    (
        "BSD-4-Clause",
        (
            "bsd-permission",
            "bsd-source",
            "bsd-binary",
            "bsd-advertising",
            "bsd-endorsement",
        ),
    ),
    ("BSD-3-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-permission", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-permission", "mit-notice")),
    ("MIT-0", ("mit-permission", "as-is")),
    ("ISC", ("isc-permission", "as-is")),
    *((name, (name,)) for name in GRANT_PATTERNS),
    ("Public-Domain", ("public-domain",)),
    ("All-Rights-Reserved", ("all-rights-reserved",)),
)

# A document is assigned the first category that contains one of its licences. "All rights reserved" comes last,
# because it usually just precedes the grant.
LICENCE_CATEGORIES = {
    "restricted": ("CC-BY-NC", "CC-BY-NC-ND", "CC-BY-NC-SA", "CC-BY-ND"),
    "copyleft": (
        "AGPL-3.0",
        "CC-BY-SA",
        "GPL",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ),
    "permissive": (
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-4-Clause",
        "CC-BY",
        "ISC",
        "MIT",
        "MIT-0",
    ),
    "public_domain": ("CC0-1.0", "Public-Domain", "Unlicense"),
    "reserved": ("All-Rights-Reserved",),
}
