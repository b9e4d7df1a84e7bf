"""Licence templates and the labelled seed paragraphs generated from them."""

import random

from pyspark.sql import DataFrame, SparkSession

from hangarcast.llm.seeds.dictionary import DICTIONARY
from hangarcast.sources.storage import create_small_dataframe

NO_LICENCE, UNKNOWN = "none", "unknown"

# Licence names as they appear in notices, by family.
_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT Licence", "MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "CC0", "Unlicense"],
}
# Common notice templates, formatted with a licence name.
_NOTICES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under a {}",
    "Available under the terms of the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
]
# Sentences from the licence texts themselves.
_PASSAGES = {
    "Apache": [
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an AS IS BASIS",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
}
# Names of licences outside these families, and hard negatives that only resemble a notice.
_OTHER_NAMES = (
    "Artistic Boost Eclipse Elastic Enterprise Evaluation OpenSSL Python Zlib".split()
)
_HARD_NEGATIVES = [
    "a driving license is required by law",
    "the general public was not admitted",
    "version 2.0 was released under pressure",
    "they studied at MIT and worked on the Apache server",
    "all seats are reserved and human rights are discussed",
    "GNU tools run on BSD and in Mozilla",
    "a licensed doctor may work in the public domain of health",
    "creative people in the commons",
]
# In descending order of frequency. The final "mit" is the German word, not the MIT licence.
_FUNCTION_WORDS = (
    "the of and to a in is that for it as was with be by on not this are or from at an you all any "
    "no may can under mit"
).split()
_FUNCTION_WORD_WEIGHTS = [1 / rank for rank in range(2, len(_FUNCTION_WORDS) + 2)]


def get_licence_templates() -> dict[str, list[str]]:
    """Return each licence family's templates, against which predictions are compared."""
    notices = {
        family: [notice.format(name) for name in names for notice in _NOTICES]
        for family, names in _NAMES.items()
    }
    families = sorted(notices.keys() | _PASSAGES.keys())
    return {
        family: notices.get(family, []) + _PASSAGES.get(family, [])
        for family in families
    }


def generate_seed_paragraphs(
    spark: SparkSession, per_family: int = 120, seed: int = 0
) -> DataFrame:
    """Generate labelled rows of ``text`` and ``family``.

    The rows cover templates wrapped in filler, unknown licences and text with no licence.
    """
    rng = random.Random(seed)
    examples = [
        (
            rng.choice(
                rng.choice([templates, templates, _PASSAGES.get(family, templates)])
            ),
            family,
        )
        for family, templates in get_licence_templates().items()
        for _ in range(per_family)
    ]
    examples += [(_random_other_notice(rng), UNKNOWN) for _ in range(3 * per_family)]
    examples += [(rng.choice(_HARD_NEGATIVES), NO_LICENCE) for _ in range(per_family)]
    examples += [("", NO_LICENCE)] * per_family
    rows = [(_wrap_in_filler(rng, text), family) for text, family in examples]
    rows += [
        (_random_filler(rng, rng.choice([10, 30, 150])), NO_LICENCE)
        for _ in range(10 * per_family)
    ]
    return create_small_dataframe(spark, rows, "text string, family string")


def _random_other_notice(rng: random.Random) -> str:
    name = rng.choice([rng.choice(_OTHER_NAMES), "".join(rng.choices(DICTIONARY, k=2))])
    suffix = rng.choice(
        ["License", "Public License", "Software License", "Community Licence", "1.0"]
    )
    return rng.choice(_NOTICES).format(f"{name} {suffix}")


def _wrap_in_filler(rng: random.Random, text: str) -> str:
    prefix = rng.choice(
        ["", "", "This work is", "Copyright (c) 2020 The authors.", "This file is"]
    )
    suffix = rng.choice(
        ["", "", ", version 3", ", version 2 or later", ". See the LICENSE file"]
    )
    return f"{_random_filler(rng, 20)} {prefix} {text}{suffix}. {_random_filler(rng, 20)}".strip()


def _random_filler(rng: random.Random, max_words: int) -> str:
    """Generate filler with a prose-like word distribution, dominated by a few function words."""
    length = rng.randint(0, rng.choice([max_words // 8, max_words]))
    function_words = rng.choices(_FUNCTION_WORDS, _FUNCTION_WORD_WEIGHTS, k=length)
    vocabulary = rng.choice([DICTIONARY, _FUNCTION_WORDS, ["something"]])
    return " ".join(
        rng.choice([word, rng.choice(vocabulary)]) for word in function_words
    )
