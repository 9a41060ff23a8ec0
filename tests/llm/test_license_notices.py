"""Every known licence is found by the notice that its authors publish, with its own signs and line breaks."""

from __future__ import annotations

import pytest

from curato.llm.license_rules import RULES
from curato.llm.licenses import find_licenses

GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version."""
CC = "This work is licensed under a Creative Commons Attribution{} 4.0\nInternational License."

#: The published wording of each sentence.
WORDING = {
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
""",
    "mit-notice": """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "as-is": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "no-liability": """IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "apache2-named": "Licensed under the Apache License, Version 2.0.",
    "apache2-defined": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache2-granted": 'The ASF licenses this file\nto you under the Apache License, Version 2.0 (the\n"License");',
    "apache2-no-use": "you may not use this file except in compliance with the License.",
    "apache2-copy": "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n",
    "apache2-as-is": """Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd-grant": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
""",
    "bsd-source": """1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
""",
    "bsd-binary": """2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
    "bsd-endorse": """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "gpl-grant": GPL.format(":", "", ",", 3),
    "gpl2-grant": GPL.format(";", "", ";", 2),
    "lgpl3-grant": GPL.format(":", "Lesser ", ",", 3),
    "gpl3-named": "This program is licensed under the GNU General Public License, version 3.",
    "gpl2-named": "This program is licensed under the GNU General Public License, version 2.",
    "lgpl3-named": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "lgpl21-named": "This library is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl21-grant": GPL.format(";", "Lesser ", ";", "2.1"),
    "agpl3-named": "This program is licensed under the GNU Affero General Public License, version 3.",
    "agpl3-grant": GPL.format(":", "Affero ", ",", 3),
    "zlib-grant": """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
""",
    "boost-named": "Distributed under the Boost Software License, Version 1.0.",
    "boost-grant": """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to
do so, all subject to the following:
""",
    "mpl2-named": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "mit-named": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT license.",
    "cc-by-named": "This work is licensed under CC BY 4.0.",
    "cc-by-sa-named": "This work is licensed under CC BY-SA 4.0.",
    "cc-by-nc-named": "This work is licensed under CC BY-NC 4.0.",
    "cc-by-nd-named": "This work is licensed under CC BY-ND 4.0.",
    "cc-by-nc-sa-named": "This work is licensed under CC BY-NC-SA 4.0.",
    "cc-by-titled": CC.format(""),
    "cc-by-sa-titled": CC.format("-ShareAlike"),
    "cc-by-nc-titled": CC.format("-NonCommercial"),
    "cc-by-nd-titled": CC.format("-NoDerivatives"),
    "cc-by-nc-sa-titled": CC.format("-NonCommercial-ShareAlike"),
    "cc0-named": "Released under CC0 1.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


@pytest.mark.parametrize("names, license", RULES)
@pytest.mark.parametrize("sign", ["", "# ", " * ", "// "])
def test_published_notices_are_found(names, license, sign):
    notice = "\n".join(WORDING[name] for name in names)
    text = "\n".join(sign + line for line in f"Copyright (c) 2020 Somebody\n\n{notice}\n\nimport os".split("\n"))
    (found,) = find_licenses(text)
    assert found[0] == license
    assert text[found[1]: found[2]].split()[-1] in notice


def test_sentences_inside_others_do_not_count():
    text = "SPDX-License-Identifier: MIT-0\nNothing here is licensed under the MIT license of old."
    assert [license for license, _, _ in find_licenses(text)] == ["MIT-0"]


@pytest.mark.parametrize("expression, licenses", [
    ("MIT", ["MIT"]),
    ("apache-2.0", ["Apache-2.0"]),
    ("GPL-2.0-only", ["GPL-2.0-only"]),
    ("MPL-2.0 */", ["MPL-2.0"]),
    ("GPL-3.0-or-later.", ["GPL-3.0-or-later"]),
    ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ("(LGPL-2.1+ AND BSD-3-Clause) OR MIT -->", ["LGPL-2.1+", "BSD-3-Clause", "MIT"]),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", ["GPL-2.0-or-later"]),
    ("NOASSERTION", []),
    ("", []),
])
def test_tags_are_read_as_expressions(expression, licenses):
    text = f"// SPDX-License-Identifier: {expression}\nimport os"
    found = find_licenses(text)
    assert [license for license, _, _ in found] == licenses
    assert all(text[start:end].lower() == license.lower() for license, start, end in found)


@pytest.mark.parametrize("text, licenses", [
    ("This is not licensed under the MIT license.", []),
    ("The code isn't licensed under the MIT license.", []),
    ("It is no longer released under the MIT license.", []),
    ("If not stated otherwise, this is licensed under the MIT license.", ["MIT"]),
])
def test_denied_licences_do_not_count(text, licenses):
    assert [license for license, _, _ in find_licenses(text)] == licenses
