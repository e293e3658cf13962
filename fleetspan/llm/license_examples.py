"""Synthetic training data for the license classifier, generated by varying the templates.

Every phrasing used with a family's name also appears with other license names and in negated form.
This way the model assigns weight to the family's name rather than to shared boilerplate.
"""

from __future__ import annotations

import random

from fleetspan.llm.license_templates import (
    CLAUSES,
    NAMES,
    OTHER_NAMES,
    PROPRIETARY,
    SHORT_NAMES,
    TAGS,
)

UNKNOWN = "unknown"

_VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
    "used",
)
_GRANT_PHRASES = (
    "under",
    "under the",
    "under the terms of the",
    "subject to the",
    "and governed by a",
)
_NEGATION_PHRASES = (
    "is not",
    "isn't",
    "was never",
    "is no longer",
    "may not be",
    "cannot be",
)
_VERSIONS = (
    "",
    "",
    "1.0",
    "v. 2.0",
    "Version 2.1",
    "version 3 or later",
    "4.0 International License",
)

# Synthetic context for notices, and hard negatives that only share their vocabulary.
_CONTEXT_SENTENCES = (
    "Copyright 2021 The Example Authors",
    "This work is",
    "This program is free software, you can redistribute it and/or modify it",
    "you may not use this file except in compliance with the License",
    "See the LICENSE file in the source distribution for details",
    "either version 3 of the License, or (at your option) any later version",
    "This library and its documentation are part of the GNU project",
    "It is provided without any warranty, and is not fit for a particular purpose",
    "If a copy was not distributed with this file, ask the person who gave it to you",
)
_HARD_NEGATIVES = (
    "She studied at MIT before she got a license to practise",
    "The Apache web server, version 2.0, was released in spring",
    "The library is open to the general public free of charge",
    "All seats are reserved, and all rights of passengers are listed at the gate",
    "A gnu is lesser known than other creative animals of the commons",
    "Permission was granted to copy the files in binary form",
    "The public domain name system is available under heavy load",
    "Attribution of the international work is subject to dispute",
    "The report was published under a pseudonym, and released under state law",
    "Commercial and non commercial users share the road alike",
)


def _generate_statement(rng: random.Random, name: str, is_short: bool = False) -> str:
    versioned_name = f"{name} {rng.choice(_VERSIONS)}"
    if is_short:
        return f"{rng.choice((*TAGS, 'Licensed under', 'licensed under the'))} {name}"
    grant = f"{rng.choice(_VERBS)} {rng.choice(_GRANT_PHRASES)} {versioned_name}"
    return rng.choice(
        (
            versioned_name,
            f"{rng.choice(TAGS)} {versioned_name}",
            grant,
            f"This file is {grant}",
        )
    )


def _generate_notice(rng: random.Random, family: str) -> str:
    variants = [
        *(_generate_statement(rng, name) for name in NAMES.get(family, ())),
        *(
            _generate_statement(rng, name, is_short=True)
            for name in 2 * SHORT_NAMES.get(family, ())
        ),
    ]
    for clause in CLAUSES.get(family, ()):
        words = clause.split()
        if len(words) > 9 and rng.random() < 0.3:
            del words[rng.randrange(len(words))]
        variants.append(" ".join(words))
    return rng.choice(variants)


def _generate_hard_negative(rng: random.Random) -> str:
    name = rng.choice(rng.choice([*NAMES.values(), *SHORT_NAMES.values()]))
    negated = " ".join(
        [*map(rng.choice, (_NEGATION_PHRASES, _VERBS, _GRANT_PHRASES[:3])), name]
    )
    other = _generate_statement(rng, rng.choice(OTHER_NAMES))
    return rng.choice(
        (negated, other, other, rng.choice(_HARD_NEGATIVES + _CONTEXT_SENTENCES), "")
    )


def generate_training_examples(
    per_family: int = 200, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(family, paragraph)`` pairs: notices in context and ``unknown`` hard negatives."""
    rng = random.Random(seed)

    def generate_paragraph(family: str) -> str:
        sentence = (
            _generate_hard_negative(rng)
            if family == UNKNOWN
            else _generate_notice(rng, family)
        )
        # "All rights reserved" often appears alongside a grant, which takes precedence.
        context = _CONTEXT_SENTENCES + (
            () if family == UNKNOWN else 2 * CLAUSES[PROPRIETARY][:1]
        )
        parts = [sentence, *rng.sample(context, rng.choice((0, 0, 1, 2, 3)))]
        return ". ".join(rng.sample(parts, len(parts)))

    families = [*(NAMES | CLAUSES), *[UNKNOWN] * 6]
    return [
        (family, generate_paragraph(family))
        for family in families
        for _ in range(per_family)
    ]
