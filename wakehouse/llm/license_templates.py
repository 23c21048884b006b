"""Default notice templates for license scanning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A notice template. A match must contain the exact words of `key`, which distinguish it from similar licenses."""

    license: str
    text: str
    key: str = ""


# Prefixes of one-line notices, and the license names they use, keyed by SPDX identifier.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

# Licenses to detect in SPDX tags, in addition to those listed above.
_OTHER_SPDX_IDS = (
    "0BSD",
    "BSL-1.0",
    "EPL-2.0",
    "ISC",
    "LGPL-2.1",
    "MIT-0",
    "Unlicense",
    "Zlib",
)

# Full names of the Creative Commons terms, as written in license footers.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Name and version used in each GNU license header.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}


def _spdx_tag(license_id: str) -> Notice:
    return Notice(
        license_id,
        f"SPDX-License-Identifier: {license_id}",
        f"Identifier: {license_id}",
    )


def _creative_commons_footer(license_id: str) -> Notice:
    _, *terms, version = license_id.split("-")
    name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in terms)} {version}"
    return Notice(license_id, f"Licensed under a {name} International License.", name)


def _gnu_header(license_id: str) -> Notice:
    variant, version = _GNU_LICENSES[license_id]
    name = f"GNU {variant} Public License as published by the Free Software Foundation, either version {version}"
    prefix = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return Notice(
        license_id,
        f"{prefix} {name} of the License, or (at your option) any later version.",
        name,
    )


# Standard headers and grant clauses, quoted from the license texts.
_HEADERS = (
    Notice(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0",
    ),
    Notice(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    *map(_gnu_header, _GNU_LICENSES),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software.",
    ),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        "Mozilla Public License, v. 2.0",
    ),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "public domain",
    ),
    Notice("All-Rights-Reserved", "All rights reserved."),
)

NOTICES = (
    *(
        Notice(license_id, f"{prefix} {name}.", name.removeprefix("the "))
        for license_id, name in _LICENSE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *map(_spdx_tag, (*_LICENSE_NAMES, *_OTHER_SPDX_IDS)),
    *(
        _creative_commons_footer(license_id)
        for license_id in _LICENSE_NAMES
        if license_id.startswith("CC-BY")
    ),
    *_HEADERS,
)
