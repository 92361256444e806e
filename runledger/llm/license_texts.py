"""Reference texts of common licences and licence notices, keyed by SPDX identifier."""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{family} Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""

# Full text for short licences, and the standard file header for long ones.
LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0": _GNU_HEADER.format(family="Affero General", version=3),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.
    """,
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0": _GNU_HEADER.format(family="General", version=2),
    "GPL-3.0": _GNU_HEADER.format(family="General", version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0": _GNU_HEADER.format(family="Lesser General", version=3),
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.
    """,
}

# Maps each SPDX identifier to its (category, aliases).
LICENSES = {
    "0BSD": ("permissive", ["BSD Zero Clause License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "Artistic-1.0-Perl": ("copyleft", []),
    "BSD-2-Clause": ("permissive", ["Simplified BSD License", "2-Clause BSD License"]),
    "BSD-3-Clause": ("permissive", ["New BSD License", "3-Clause BSD License"]),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-NC-ND-4.0": ("non_commercial", []),
    "CC-BY-NC-SA-4.0": ("non_commercial", []),
    "CC-BY-ND-4.0": ("restricted", []),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "GFDL-1.2": ("copyleft", ["GNU Free Documentation License, Version 1.2"]),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, Version 1.3"]),
    "GPL-1.0": ("copyleft", ["GNU General Public License, version 1"]),
    "GPL-2.0": (
        "copyleft",
        ["GNU General Public License, version 2", "GPLv2", "GPL-2.0-only"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GNU General Public License, version 3", "GPLv3", "GPL-3.0-only"],
    ),
    "ISC": ("permissive", []),
    "LGPL-2.0": ("copyleft", ["GNU Library General Public License, version 2"]),
    "LGPL-2.1": ("copyleft", ["GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    "MIT": ("permissive", ["MIT License (MIT)"]),
    "MPL-1.1": ("copyleft", ["Mozilla Public License, version 1.1"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public_domain", []),
}
# Licence categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "non_commercial", "restricted")

# One-line notices follow the template "<subject> <verb> <licence name>".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "restricted",
    "All rights reserved.",
)

# Canonical digests of the full licence texts that Debian ships in /usr/share/common-licenses.
DIGESTS = {
    "Apache-2.0": "6b5353d15b9d21a2cd5e084cc5e0a080e7abc632fd83e2cd3c021372cfcadb3c",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "BSD-3-Clause": "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
    "CC0-1.0": "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",
    "GFDL-1.2": "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    "GFDL-1.3": "90af0062c523b30b7df6f0a02e9af78d16f7a0c69e3417eb55ff09e481703a8c",
    "GPL-1.0": "248249437d66d347864d663050a7e6c8d1f5374d936932ca5e7da91b7b81a6a4",
    "GPL-2.0": "04b6b5f8eafc64e16f076695189e0d8dca585e01b36cd4eef0626a65471161bf",
    "GPL-3.0": "e1cf94f9b9a54755ade917e695ce2f422d94637a37cebe26c4802fd13c50e53e",
    "LGPL-2.0": "c166f3a24cee6fcca581db4e645a28764c92d8e2401068539b61932ef443d8eb",
    "LGPL-2.1": "056836c4073f430ecd222a1586be8d2a8aea911df3461326c29e8f4d0e1196e7",
    "LGPL-3.0": "ca8fa5e5c9f5a9f8618672110ada0a993440b0c3938d53695b266499b568cdd1",
    "MPL-1.1": "236e2c5c1867ffa10f220a1c4225ab23bcec404185685b721d13a30eacb1a01f",
    "MPL-2.0": "960c67e1dcc432a717ea834649155fc076ca157cd572cb07a2d0d0304c4790da",
}
# Digests of the same texts up to "END OF TERMS AND CONDITIONS", as projects often omit the appendix.
DIGESTS_WITHOUT_APPENDIX = {
    "Apache-2.0": "1dab302019a519db881758723ca336db6e6b3f28fcf3eb2729c6777e5ab978d3",
    "GPL-1.0": "5391422eed3c6b32405a7856a8f4594bbe9438be63ccbb86b4b7777b4a09feed",
    "GPL-2.0": "3058ce8b078a3a6919a1343e621902ea3b4216e7dce2e04eb19a3fddf8e1d7e4",
    "GPL-3.0": "6940c1aa6cf595fbe9609652e6decb04c9c98c832962dcb99664cf585f399d6e",
    "LGPL-2.0": "99adf4025ffdb2f6fe9c0ef667059c315b35a4fa508a1701841d81f920e33a0c",
    "LGPL-2.1": "c09947599e289941e29d3ad89a1d692fb8933b0af747db0dbec61dbde6632493",
}
