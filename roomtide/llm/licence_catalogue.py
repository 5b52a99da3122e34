"""Built-in catalogue of licence texts and notices."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Canonical digests of the published texts of long licences, as computed by ``read_catalogue``. A
# second digest covers the text up to "END OF TERMS AND CONDITIONS", without the usage appendix.
LONG_LICENCE_DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd85"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a42"),
    ("CC0-1.0", "2fcc0a733ca86eb3d1d620d7edf798a1"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad9"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e"),
    ("GPL-2.0", "5fc8d1eb79e6808272a01e6e9ae6b8d7"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a43050"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a765"),
    ("MPL-1.1", "53c8158fd9e5836e06dd3720254f8992"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f9"),
]

# Common licence names, keyed by SPDX identifier.
_NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero 1.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "Unlicense": [],
    "Zlib": ["zlib License"],
}
# Versioned licences, as (identifier prefix, name, versions).
_FAMILIES = [
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_SUBJECTS = [
    "",
    *(f"This {noun} is" for noun in ("work", "project", "software", "file", "content")),
]
_VERBS = ["licensed", "released", "distributed", "available"]
# Opening paragraphs of the standard file headers for these licences.
_HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "{name} as published by the Free Software Foundation, either version {number} of the License, "
    "or (at your option) any later version."
)


def iter_known_licences() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) pairs for the built-in licence texts, file headers and notices."""
    names_by_licence = dict(_names())
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield from _iter_headers()
    for licence, names in names_by_licence.items():
        for name in names:
            for prefix in (
                f"{subject} {verb} under" for subject in _SUBJECTS for verb in _VERBS
            ):
                yield from (
                    (licence, f"{prefix} {article} {name}") for article in ("", "the")
                )
        yield licence, f"License: {licence}"
        yield licence, f"SPDX-License-Identifier: {licence}"
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=str):
        licence, terms = file.name.removesuffix(".txt"), file.read_text(
            encoding="utf-8"
        )
        for title in [
            "",
            *names_by_licence[licence],
            *(f"The {name}" for name in names_by_licence[licence]),
        ]:
            yield licence, f"{title}\n{terms}"
            yield licence, f"{title}\nAll rights reserved.\n{terms}"


def _iter_headers() -> Iterator[tuple[str, str]]:
    yield from _HEADERS.items()
    for family, name, versions in _FAMILIES:
        if family.endswith("GPL"):
            for version, work in product(versions, ("program", "library", "file")):
                short_version = version.removesuffix(".0")
                yield f"{family}-{version}", _GNU_HEADER.format(
                    work=work, name=name, number=short_version
                )


def _names() -> Iterator[tuple[str, list[str]]]:
    for licence, names in _NAMES.items():
        yield licence, [licence, *names]
    for family, name, versions in _FAMILIES:
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            prefixes = [
                f"{family} ",
                f"{family} v",
                f"{name} ",
                f"{name} v",
                f"{name}, version ",
            ]
            yield f"{family}-{version}", [
                prefix + variant for prefix in prefixes for variant in version_variants
            ]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        expanded_terms = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            spdx_id = f"CC-{terms}-{version}"
            full_name = f"Creative Commons {expanded_terms} {version}"
            yield spdx_id, [
                spdx_id,
                f"{spdx_id} License",
                full_name,
                f"{full_name} {jurisdiction} License",
            ]
