"""Names and standard notice clauses for each license family."""

from __future__ import annotations

PROPRIETARY = "proprietary"


def _creative_commons_names(*conditions: str) -> tuple[str, ...]:
    prefixes = ("CC BY", "Creative Commons BY", "Creative Commons Attribution")
    return (
        *(f"{prefix} {condition}" for prefix in prefixes for condition in conditions),
        *(f"Attribution {condition} 4.0 International" for condition in conditions),
    )


def _gnu_names(acronym: str, *titles: str) -> tuple[str, ...]:
    return (
        *titles,
        acronym,
        *(f"{acronym}{v}{version}" for v in ("", "v") for version in "123"),
    )


# Unambiguous names for each family. When names overlap, the longest match takes precedence.
NAMES = {
    "MIT": ("MIT License", "MIT-style license", "MIT/X11 License", "Expat License"),
    "Apache": ("Apache License", "Apache Software License", "Apache 2.0", "Apache v2"),
    "BSD": (
        "BSD License",
        "BSD-style license",
        *(name for n in "234" for name in (f"BSD {n}-Clause", f"{n}-Clause BSD")),
    ),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License", "MPL 1.1", "MPL 2.0", "MPLv2"),
    "GPL": _gnu_names("GPL", "GNU General Public License", "GNU Public License"),
    "LGPL": _gnu_names(
        "LGPL", "Lesser General Public License", "Library General Public License"
    ),
    "AGPL": _gnu_names("AGPL", "Affero General Public License", "Affero GPL"),
    "GFDL": ("GNU Free Documentation License", "GFDL", "GNU FDL"),
    "CC-BY": _creative_commons_names(""),
    "CC-BY-SA": _creative_commons_names("SA", "ShareAlike", "Share Alike"),
    "CC-BY-ND": _creative_commons_names(
        "ND", "NoDerivatives", "NoDerivs", "No Derivative", "No Derivatives"
    ),
    "CC-BY-NC": _creative_commons_names("NC", "NonCommercial", "Non Commercial"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}
# Ambiguous names that identify a family only in a tag or after "licensed under".
SHORT_NAMES = {
    "MIT": ("MIT", "Expat"),
    "BSD": ("BSD",),
    "ISC": ("ISC",),
    "MPL": ("MPL",),
}

# Licenses outside these families, used as negatives so they are not mistaken for similar ones.
OTHER_NAMES = (
    "Academic Free License",
    "Boost Software License",
    "Business Source License",
    "Common Development and Distribution License",
    "Common Public License",
    "LaTeX Project Public License",
    "Microsoft Public License",
    "Open Data Commons Attribution License",
    "Open Government Licence",
    "SIL Open Font License",
    "zlib License",
    "CDDL 1.1",
    "OSL 3.0",
    "PSF 2.0",
)

# Phrases that precede a license name in a sentence (GRANTS) or in a tag (TAGS).
GRANTS = (
    "under",
    "subject to",
    "governed by",
    "covered by",
    "licensed as",
    "licensed with",
)
TAGS = ("SPDX-License-Identifier:", "License:")
# Words allowed between a grant phrase and the license name, in addition to version numbers.
CONNECTING_WORDS = (
    "a an and any conditions either gnu later modified new of open or permissive provisions "
    "revised simplified source standard terms the v version"
).split()
# Words that negate a later grant in the same clause, and words that end the negation's scope.
NEGATIONS = ("not", "never", "nor", "cannot", "no longer")
NEGATION_TERMINATORS = ("and", "but", "except", "than", "unless")

# Standard clauses that identify a family without naming it.
CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "This work is in the public domain",
        "This file is in the public domain",
    ),
    PROPRIETARY: (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}
