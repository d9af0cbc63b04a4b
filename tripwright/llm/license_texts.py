"""Wording of common licence texts and notices, by SPDX name; white space and case don't matter.

What stands between ⟦ and ⟧ tells a licence from its relatives and must match word for word.
"""

from importlib.resources import files

TEMPLATES: dict[str, str | list[str]] = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: ⟦The above
        copyright notice and this permission notice⟧ shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that ⟦the above copyright notice and this permission notice⟧ appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Zlib": """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
        to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim
        that you wrote the original software. If you use this software in a product, an acknowledgment in the product
        documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as
        such, and must not be misrepresented as being the original software. 3. This notice may not be removed or
        altered from any source distribution.""",
    "MPL-2.0 notice": """
        This Source Code Form is subject to the terms of the ⟦Mozilla Public License, v. 2.0⟧. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "Apache-2.0 notice": "Licensed under the ⟦Apache License, Version 2.0⟧",
    "MIT notice": "Released under the ⟦MIT License⟧",
}

_GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"),
        ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
for _short, _kind, _version in _GNU:
    _name, _spdx = f"GNU {_kind} Public License", f"{_short}-{_version if '.' in _version else _version + '.0'}"
    _may = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    _later = f"{_may} ⟦{_name}⟧ as published by the Free Software Foundation, either ⟦version {_version} of the License⟧, or (at your option) ⟦any later version⟧."
    _rest = f"""
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {_name} for more details. You
        should have received a copy of the {_name} along with this program. If not, see https://www.gnu.org/licenses/."""
    _only = [f"{_may} ⟦{_name} version {_version}⟧ as published by the Free Software Foundation.",
             f"{_may} ⟦{_name}⟧ as published by the ⟦Free Software Foundation, version {_version}⟧."]
    TEMPLATES |= {
        f"{_spdx}-or-later": [_later, _later + _rest],
        f"{_spdx}-only": [*_only, *(x + _rest for x in _only)],
        f"{_spdx} notice": f"This work is licensed under the ⟦{_name}, version {_version}⟧",
    }

for _code, _terms in {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives",
                      "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
    TEMPLATES[f"CC-{_code}-4.0 notice"] = [
        f"Licensed under ⟦CC {_code} 4.0⟧",
        f"This work is licensed under a ⟦Creative Commons Attribution{_terms} 4.0⟧ International License"]

_conditions = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_endorsement = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to ⟦endorse or promote
    products derived from this software⟧ without specific prior written permission."""
_disclaimer = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEMPLATES |= {"BSD-2-Clause": _conditions + _disclaimer, "BSD-3-Clause": _conditions + _endorsement + _disclaimer}

#: Whole licences that are too long to stand here. The Affero licence shares most of its text with GPL-3.0.
_own_words = {"GPL-3.0": "refers to version 3 of the GNU General Public License"}
for _file in sorted(files("tripwright.llm").joinpath("licenses").iterdir(), key=lambda x: x.name):
    _name, _text = _file.name.removesuffix(".txt"), _file.read_text("utf-8")
    if _name in _own_words:
        _text = _text.replace(_own_words[_name], f"⟦{_own_words[_name]}⟧")
    _others = TEMPLATES.get(_name, [])
    TEMPLATES[_name] = [*([_others] if isinstance(_others, str) else _others), _text]
