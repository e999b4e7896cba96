"""Templates for common license texts and notices, labelled with SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license text or notice."""

    license: str
    text: str


# Opening license clauses, which are often quoted on their own, or the licenses' standard notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_NO_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law."""

# Text that follows the opening clauses. Longer licenses are stored in full in ``license_texts``.
_CLOSING_CLAUSES = {
    "MIT": _NO_WARRANTY.format(parties="AUTHORS OR COPYRIGHT HOLDERS"),
    "BSD-2-Clause": _BSD_NO_WARRANTY,
    "BSD-3-Clause": _BSD_NO_WARRANTY,
    "ISC": _ISC_NO_WARRANTY,
    "Unlicense": f"{_DEDICATION} {_NO_WARRANTY.format(parties='AUTHORS')} "
    "For more information, please refer to <https://unlicense.org/>",
}
_TEXTS = {
    "MIT": _MIT,
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {_BSD_THIRD_CLAUSE}",
    "ISC": _ISC,
    "MPL-2.0": _MOZILLA,
    "Unlicense": _UNLICENSE,
    "CC0-1.0": "CC0 1.0 Universal",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
}
# Phrases that follow "released", "licensed" or "available" in a one-line notice.
_MENTIONS = {
    "MIT": "under the MIT License",
    "Apache-2.0": "under the Apache License, Version 2.0",
    "BSD-2-Clause": "under the BSD 2-Clause License",
    "BSD-3-Clause": "under the BSD 3-Clause License",
    "ISC": "under the ISC License",
    "MPL-2.0": "under the Mozilla Public License 2.0",
}
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _common_templates() -> Iterator[Template]:
    yield from (Template(*entry) for entry in (*_TEXTS.items(), *_MENTIONS.items()))
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        yield Template(spdx_id, _GNU.format(name=name, version=version))
        yield Template(spdx_id, f"{name}, version {version}")
    for code in _CC_LICENSES:
        name = "-".join(_CC_TERMS[term] for term in code.split("-"))
        for version in ("3.0", "4.0"):
            yield Template(f"CC-{code}-{version}", f"CC {code} {version}")
            yield Template(f"CC-{code}-{version}", f"Creative Commons {name} {version}")
    for spdx_id, closing_clause in _CLOSING_CLAUSES.items():
        yield Template(spdx_id, f"{_TEXTS[spdx_id]} {closing_clause}")
    for file in sorted(
        (resources.files(__package__) / "license_texts").iterdir(), key=str
    ):
        yield Template(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))


COMMON_TEMPLATES = tuple(_common_templates())
