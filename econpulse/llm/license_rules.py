"""Sentence patterns and ordered matching rules for detecting common licenses."""

# Prefilter: only sentences containing one of these stems are matched against the patterns.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "liab",
    "endorse",
    "misrepresent",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
    "under",
)

# Spelling normalizations, applied in order after lowercasing and removing punctuation.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    r"\b(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"\b(?:gnu )?affero general public license": "agpl",
    r"\b(?:gnu )?general public license": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"\bgnu free documentation license": "gfdl",
    r"\bmozilla public license": "mpl",
    r"\beclipse public license": "epl",
    r"\bcreative commons(?: org licenses)?|\bcreativecommons org licenses": "cc",
    r"\bcc attribution": "cc by",
    r"\bnon ?commercial": "nc",
    r"\bshare ?alike": "sa",
    r"\bno ?deriv(?:ative)?s?(?: works)?": "nd",
    r"(?<=gpl)v(?=\d)": " ",
    r"\b(?:version|ver|v) ?(?=\d)": "",
}

_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided) under"
    r"|modify (?:it|this document) under"
    r"|covered by|governed by|subject to)|spdx license identifier|^license)"
    r"(?: the terms (?:and conditions )?of)?(?: the| an?)? "
)
_LICENSE_NAME_SUFFIX = r"(?: license|$|(?<=identifier ...|licensed under ...))"
_GNU_VERSION_PREFIX = (
    r"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? "
)

# Maps each sentence id to the regex that matches it in a normalized sentence.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c |copyright )?(?:19|20)\d\d",
    "AllRightsReserved": r"all rights reserved",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"the above copyright notice and this permission notice shall be included",
    "IscGrant": r"permission to use copy modify and(?: or)? distribute this software",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdEndorse": r"be used to endorse or promote products derived from this software",
    "UnlicenseGrant": r"this is free and unencumbered software released",
    "NoConditions": r"with or without fee is hereby granted$",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": r"the origin of this software must not be misrepresented",
    "TitleApache2": r"apache license 2 0 january 2004",
    "TitleBoost": r"boost software license 1 0 august 17th 2003",
    "TitlePsf2": r"^python software foundation license 2",
    "TitleMpl2": r"^mpl 2 0$",
    "TitleMpl11": r"^mpl 1 1$",
    "TitleEpl2": r"^epl 2 0$",
    "TitleEpl1": r"^epl 1 0$",
    "TitleAgpl3": r"agpl 3 19 november 2007",
    "TitleLgpl3": r"lgpl 3 29 june 2007",
    "TitleLgpl21": r"lgpl 2 1 february 1999",
    "TitleLgpl2": r"lgpl 2 june 1991",
    "TitleGpl3": r"gpl 3 29 june 2007",
    "TitleGpl2": r"gpl 2 june 1991",
    "TitleGfdl13": r"gfdl 1 3 3 november 2008",
    "TitleGfdl12": r"gfdl 1 2 november 2002",
    "AsIs": r"(?:provided|distributed) (?:\w+ ){0,10}as is|without any warranty",
    "NoLiability": r"in no event (?:shall|will) (?:\w+ ){1,10}liable",
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "GnuLater": r"or (?:at your option )?(?:any )?later",
    "UnderMit": _LICENSED_UNDER_PATTERN + "mit" + _LICENSE_NAME_SUFFIX,
    "UnderIsc": _LICENSED_UNDER_PATTERN + "isc" + _LICENSE_NAME_SUFFIX,
    "UnderApache2": _LICENSED_UNDER_PATTERN + r"apache(?: software)?(?: license)? 2",
    "UnderBsd3": _LICENSED_UNDER_PATTERN
    + r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "UnderBsd2": _LICENSED_UNDER_PATTERN
    + r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "UnderBoost": _LICENSED_UNDER_PATTERN + r"(?:boost software license|bsl 1 0)",
    "UnderPsf2": _LICENSED_UNDER_PATTERN
    + r"(?:python software foundation license|psf) 2",
    "UnderMpl2": _LICENSED_UNDER_PATTERN + "mpl 2",
    "UnderMpl11": _LICENSED_UNDER_PATTERN + "mpl 1 1",
    "UnderEpl2": _LICENSED_UNDER_PATTERN + "epl 2",
    "UnderEpl1": _LICENSED_UNDER_PATTERN + "epl 1",
    "UnderGfdl13": _LICENSED_UNDER_PATTERN + "gfdl 1 3",
    "UnderGfdl12": _LICENSED_UNDER_PATTERN + "gfdl 1 2",
    "UnderAgpl3": _LICENSED_UNDER_PATTERN + f"agpl{_GNU_VERSION_PREFIX}3",
    "UnderLgpl3": _LICENSED_UNDER_PATTERN + f"lgpl{_GNU_VERSION_PREFIX}3",
    "UnderLgpl21": _LICENSED_UNDER_PATTERN + f"lgpl{_GNU_VERSION_PREFIX}2 1",
    "UnderLgpl2": _LICENSED_UNDER_PATTERN + f"lgpl{_GNU_VERSION_PREFIX}2(?! 1)",
    "UnderGpl3": _LICENSED_UNDER_PATTERN + f"gpl{_GNU_VERSION_PREFIX}3",
    "UnderGpl2": _LICENSED_UNDER_PATTERN + f"gpl{_GNU_VERSION_PREFIX}2",
    "UnderGpl": _LICENSED_UNDER_PATTERN + f"gpl(?!{_GNU_VERSION_PREFIX}[23])",
    "UnderCc": _LICENSED_UNDER_PATTERN + "cc by",
    "CcNonCommercial": r"(?<=cc by )nc",
    "CcShareAlike": r"(?<=cc by |cc by nc )sa",
    "CcNoDerivatives": r"(?<=cc by |cc by nc )nd",
    "CcVersion4": r"(?<=cc by |cc by .. |cc by nc .. )4 0",
    "CcVersion3": r"(?<=cc by |cc by .. |cc by nc .. )3 0",
    "UnderCc0": _LICENSED_UNDER_PATTERN + r"(?:cc )?(?:cc0|zero)",
    "PublicDomain": r"(?:is in|(?:released|placed) in(?:to)?|dedicated to) the public domain",
}

RIGHTS_RESERVED = "All-Rights-Reserved"

# License categories, from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# Licenses identified by the title of their full text, or by a notice that names them.
_GNU_LICENSES = {
    "AGPL-3.0": "Agpl3",
    "LGPL-3.0": "Lgpl3",
    "LGPL-2.1": "Lgpl21",
    "LGPL-2.0": "Lgpl2",
    "GPL-3.0": "Gpl3",
    "GPL-2.0": "Gpl2",
    "GFDL-1.3": "Gfdl13",
    "GFDL-1.2": "Gfdl12",
}
_TITLED_LICENSES = (
    ("Apache-2.0", "permissive", "Apache2"),
    ("BSL-1.0", "permissive", "Boost"),
    ("PSF-2.0", "permissive", "Psf2"),
    ("MPL-2.0", "copyleft", "Mpl2"),
    ("MPL-1.1", "copyleft", "Mpl11"),
    ("EPL-2.0", "copyleft", "Epl2"),
    ("EPL-1.0", "copyleft", "Epl1"),
    *((name, "copyleft", suffix) for name, suffix in _GNU_LICENSES.items()),
)
_CC_LICENSES = (
    ("CC-BY-NC-SA", "restricted", "UnderCc CcNonCommercial CcShareAlike"),
    ("CC-BY-NC-ND", "restricted", "UnderCc CcNonCommercial CcNoDerivatives"),
    ("CC-BY-NC", "restricted", "UnderCc CcNonCommercial"),
    ("CC-BY-ND", "restricted", "UnderCc CcNoDerivatives"),
    ("CC-BY-SA", "copyleft", "UnderCc CcShareAlike"),
    ("CC-BY", "permissive", "UnderCc"),
)

# Each rule is (license, category, consecutive sentence ids), where "?" marks an optional id.
# Rules are applied in order and consume the ids they match, so longer rules come first.
RULES = (
    ("MIT", "permissive", "UnderMit? MitGrant MitNotice AsIs? NoLiability?"),
    (
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdEndorse AsIs? NoLiability?",
    ),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs? NoLiability?"),
    ("MIT-0", "permissive", "MitGrant AsIs NoLiability?"),
    ("0BSD", "permissive", "IscGrant NoConditions AsIs? NoLiability?"),
    ("ISC", "permissive", "IscGrant AsIs? NoLiability?"),
    ("Zlib", "permissive", "AsIs? NoLiability? ZlibGrant ZlibOrigin"),
    ("Unlicense", "public_domain", "UnlicenseGrant PublicDomain"),
    ("Apache-2.0", "permissive", "UnderApache2 ApacheCompliance?"),
    *(
        (f"{name}-or-later", "copyleft", f"Under{suffix} GnuLater")
        for name, suffix in _GNU_LICENSES.items()
    ),
    *(
        (name, category, sentence_ids)
        for name, category, suffix in _TITLED_LICENSES
        for sentence_ids in (f"Title{suffix}", f"Under{suffix}")
    ),
    ("GPL", "copyleft", "UnderGpl"),
    *(
        (name + version, category, f"{sentence_ids} {version_id}")
        for name, category, sentence_ids in _CC_LICENSES
        for version, version_id in (
            ("-4.0", "CcVersion4"),
            ("-3.0", "CcVersion3"),
            ("", ""),
        )
    ),
    ("MIT", "permissive", "UnderMit"),
    ("ISC", "permissive", "UnderIsc"),
    ("BSD-3-Clause", "permissive", "UnderBsd3"),
    ("BSD-2-Clause", "permissive", "UnderBsd2"),
    ("CC0-1.0", "public_domain", "UnderCc0 PublicDomain?"),
    ("Public-Domain", "public_domain", "PublicDomain"),
    (RIGHTS_RESERVED, "proprietary", "AllRightsReserved"),
)

# Optional prefix for every rule. An "all rights reserved" here counts as part of that license.
PREAMBLE = "AllRightsReserved? Copyright?"

# Removing these patterns, in order, collapses multiple copyright notices into a single preamble.
EXTRA_COPYRIGHT_PATTERNS = (
    " Copyright(?= Copyright)",
    " (?:Copyright|AllRightsReserved)(?=(?: Copyright)? AllRightsReserved)",
)

# Licenses whose own text contains "all rights reserved".
LICENSES_WITH_RIGHTS_RESERVED = ("MPL-1.1", "PSF-2.0")
