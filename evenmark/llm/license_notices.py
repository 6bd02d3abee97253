"""Reference text for licence notices, and generators of labelled synthetic paragraphs based on it."""

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

# Additional class labels: a licence outside the known families, and text that is not a licence notice.
UNKNOWN = "unknown"
NO_LICENSE = "none"

PROPRIETARY = "proprietary"
SOFTWARE_FAMILIES = ("Apache", "MIT", "BSD", "ISC", "GPL", "LGPL", "AGPL", "MPL", "EPL")


class LicenseFamily(NamedTuple):
    """A licence family's names, SPDX identifiers and distinctive passages from its public notices.

    ``legal_text`` holds passages found only in the full text of a long licence, which also mentions other licences.
    """

    names: tuple[str, ...]
    identifiers: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()
    legal_text: tuple[str, ...] = ()

    @property
    def statements(self) -> tuple[str, ...]:
        """Standalone notices that need no template."""
        return (
            *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in self.identifiers),
            *self.passages,
            *self.legal_text,
        )


FAMILIES = {
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache 2.0"),
        ("Apache-2.0",),
        (
            "You may not use this file except in compliance with the License. You may obtain a copy of the License at"
            " http://www.apache.org/licenses/LICENSE-2.0",
        ),
        ("Apache License Version 2.0, January 2004",),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "Expat License", "MIT/X11 License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "This permission notice shall be included in all copies or substantial portions of the Software",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL License",
            "GPL",
            "GPLv2",
            "GPLv3",
        ),
        ("GPL-2.0", "GPL-3.0"),
        legal_text=(
            "GNU General Public License Version 1, February 1989",
            "GNU General Public License Version 2, June 1991",
            "GNU General Public License Version 3, 29 June 2007",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL",
            "LGPLv3",
        ),
        ("LGPL-2.1", "LGPL-3.0"),
        legal_text=(
            "GNU Library General Public License Version 2, June 1991",
            "GNU Lesser General Public License Version 2.1, February 1999",
            "GNU Lesser General Public License Version 3, 29 June 2007",
        ),
    ),
    "AGPL": LicenseFamily(
        (
            "GNU Affero General Public License",
            "Affero GPL",
            "GNU AGPL",
            "AGPL",
            "AGPLv3",
        ),
        ("AGPL-3.0",),
        legal_text=("GNU Affero General Public License Version 3, 19 November 2007",),
    ),
    "GFDL": LicenseFamily(
        ("GNU Free Documentation License", "GNU FDL", "GFDL"),
        ("GFDL-1.2", "GFDL-1.3"),
        legal_text=(
            "GNU Free Documentation License Version 1.2, November 2002",
            "GNU Free Documentation License Version 1.3, 3 November 2008",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
        ("Mozilla Foundation is the license steward",),
    ),
    "EPL": LicenseFamily(("Eclipse Public License", "EPL 2.0"), ("EPL-1.0", "EPL-2.0")),
    "CC-BY": LicenseFamily(("CC BY", "Creative Commons Attribution"), ("CC-BY-4.0",)),
    "CC-BY-SA": LicenseFamily(
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"), ("CC-BY-SA-4.0",)
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), ("CC-BY-ND-4.0",)
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        ),
        ("CC-BY-NC-4.0",),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Unlicense", "Public Domain Dedication"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "Dedicated to the public domain",
        ),
        ("The person associating CC0 with a Work (the Affirmer)",),
    ),
    PROPRIETARY: LicenseFamily(
        (),
        (),
        (
            "All rights reserved",
            "Proprietary and confidential",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Sentence templates that take a licence name, and optional version suffixes for the name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This file is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "You should have received a copy of the {} along with this program.",
    "License: {}",
)
VERSIONS = (
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", version 2",
    ", Version 2.0",
    ", version 3",
)

# Name templates for licences outside the known families, filled with a made-up word.
UNKNOWN_NAME_TEMPLATES = (
    "{} License",
    "{} Public License",
    "{} Software License",
    "{} Open License",
    "{} License Agreement",
)

# Real licences outside the known families, held out from training to evaluate how unknown licences score.
HELD_OUT_FAMILIES = (
    LicenseFamily(("Artistic License",), ("Artistic-2.0",)),
    LicenseFamily(("Boost Software License",), ("BSL-1.0",)),
    LicenseFamily(
        ("Common Development and Distribution License", "CDDL"), ("CDDL-1.0",)
    ),
    LicenseFamily(("European Union Public License", "EUPL"), ("EUPL-1.2",)),
    LicenseFamily(("Open Database License",), ("ODbL-1.0",)),
    LicenseFamily(("SIL Open Font License",), ("OFL-1.1",)),
    LicenseFamily(("zlib License",), ("Zlib",)),
)

# Boilerplate that often accompanies a notice but does not identify its family.
RIGHTS_RESERVED_NOTICE = "Copyright 2021 Example Ltd. All rights reserved."
BOILERPLATE_SENTENCES = (
    "Copyright (c) 2019 The Authors.",
    RIGHTS_RESERVED_NOTICE,
    "The software is provided as is, without any warranty.",
)

# Hard negatives: synthetic sentences that use licence vocabulary in unrelated senses.
NEGATIVE_SENTENCES = (
    "She studied at MIT before she joined the public library.",
    "Sie geht mit ihrem Hund spazieren.",
    "The Apache server must be restarted after this file is changed.",
    "You may not drive without a license, and the general public knows it.",
    "The gnu is an antelope, and lesser herds are found in the south.",
    "Please cc the whole team and send a copy by Friday.",
    "All seats in the front row are reserved for human rights groups.",
    "The album was released under a new name in version 2 of the catalogue.",
    "Creative work is distributed unevenly across the House of Commons.",
    "Mozilla and Eclipse both released version 3.0 of their software.",
    "The source of the river lies under the hill, free of any trees.",
    "In terms of cost, this project is subject to the same conditions as the last one.",
    "A licensed pharmacist can obtain one at no charge with written permission.",
    "This program is free to attend, and details of the work are available at the desk.",
    "The code in this domain is open, and you can modify it for any purpose.",
)


def generate_training_paragraphs(
    per_class: int = 120, seed: int = 0
) -> Iterator[tuple[str, list[str]]]:
    """Yield labelled paragraphs: notices that are reworded, shortened, paired or mixed with prose, and negatives."""
    rng = random.Random(seed)
    named_families = [label for label, family in FAMILIES.items() if family.names]
    passages = (
        passage
        for family in FAMILIES.values()
        for passage in (*family.passages, *family.legal_text)
    )
    source_text = " ".join(
        [
            *NOTICE_TEMPLATES,
            *VERSIONS,
            *BOILERPLATE_SENTENCES,
            *map(str.lower, NEGATIVE_SENTENCES),
            *passages,
        ]
    )
    vocabulary = sorted(set(re.findall(r"\b[a-z0-9]+\b", source_text)))
    for index in range(per_class):
        for label, family in FAMILIES.items():
            paragraph = _add_context_sentences(
                rng,
                _generate_notice(rng, family, index),
                (*NEGATIVE_SENTENCES, *BOILERPLATE_SENTENCES * 3),
            )
            yield paragraph, sorted(
                {label, PROPRIETARY} if RIGHTS_RESERVED_NOTICE in paragraph else {label}
            )

        label_pair = rng.sample(named_families, 2)
        yield _fill_template(
            rng,
            " or the ".join(rng.choice(FAMILIES[label].names) for label in label_pair),
        ), label_pair
        spdx_expression = rng.choice((" OR ", " AND ")).join(
            rng.choice(FAMILIES[label].identifiers) for label in label_pair
        )
        yield f"SPDX-License-Identifier: {spdx_expression}", label_pair

        for word in (f"Quorvex{index}", f"Tindle{index}"):
            synthetic_family = LicenseFamily(
                tuple(template.format(word) for template in UNKNOWN_NAME_TEMPLATES),
                (f"{word}-{index % 4}.0",),
            )
            yield _add_context_sentences(
                rng, _generate_notice(rng, synthetic_family, index), NEGATIVE_SENTENCES
            ), [UNKNOWN]
        for _ in range(2):
            yield _add_context_sentences(
                rng, rng.choice(NEGATIVE_SENTENCES), NEGATIVE_SENTENCES
            ), []
            words = rng.choice(NEGATIVE_SENTENCES).split()
            start = rng.randrange(len(words))
            yield " ".join(words[start : start + rng.randint(1, 4)]), []
        # Add single-word negatives, since most corpus paragraphs that overlap with a notice share only one word.
        for word in rng.sample(vocabulary, 6):
            yield word, []


def generate_held_out_paragraphs(
    per_family: int = 12, seed: int = 0
) -> Iterator[tuple[str, list[str]]]:
    """Yield notices for the licences in ``HELD_OUT_FAMILIES``, all labelled ``unknown``."""
    rng = random.Random(seed)
    for family in HELD_OUT_FAMILIES:
        for index in range(per_family):
            yield _add_context_sentences(
                rng, _generate_notice(rng, family, index), NEGATIVE_SENTENCES
            ), [UNKNOWN]


def _generate_notice(rng: random.Random, family: LicenseFamily, index: int) -> str:
    templated_notices = (
        _fill_template(rng, name) for name in (*family.names * 2, *family.identifiers)
    )
    notices = [
        *templated_notices,
        *(f"{statement}." for statement in family.statements),
    ]
    return notices[index % len(notices)]


def _fill_template(rng: random.Random, name: str) -> str:
    template = " ".join(
        word
        for word in rng.choice(NOTICE_TEMPLATES).split()
        if "{}" in word or rng.random() > 0.1
    )
    return template.format(name + rng.choice(VERSIONS))


def _add_context_sentences(
    rng: random.Random, notice: str, context_sentences: tuple[str, ...]
) -> str:
    sentences = [notice, *rng.sample(context_sentences, rng.choice((0, 0, 1, 2)))]
    rng.shuffle(sentences)
    return " ".join(sentences)
