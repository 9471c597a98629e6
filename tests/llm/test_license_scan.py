import pytest
from pyspark.sql import functions as F

from deskmetrics.llm import license_scan as scan

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
UNLICENSE = "This is free and unencumbered software released into the public domain."
EPL = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/"""
# Made up for the tests.
HOLDER = "Copyright (c) 2020 Jane Doe"


def comment(text):
    """A text as the comment block at the start of a source file."""
    return "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */\nint main() { return 0; }"


CASES = [
    *[(form(f"{HOLDER}{gap}{text}"), [name]) for text, name in ((MIT, "MIT"), (ISC, "ISC")) for gap in ("\n\n", "\n")
      for form in (str, comment)],
    (comment(f"The MIT License\n{HOLDER}\nand the other authors\n{MIT}"), ["MIT"]),
    (f"Released under the\nMIT License\n{HOLDER}", ["MIT"]), (f"{HOLDER}. All rights\nreserved.", ["All-Rights-Reserved"]),
    (f"{HOLDER}\nThis file is licensed\nunder the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("License: MIT", ["MIT"]), (comment(f"A module\nLicense: MIT\n{HOLDER}"), ["MIT"]), ('{"license": "MIT",\n "name": "x"}', ["MIT"]),
    ("Under this license: Mitigations follow.", []), (f"He chose a license: {MIT}", ["MIT"]),
    (MIT, ["MIT"]), (APACHE, ["Apache-2.0"]),
    ("Text before.\nReleased under the MIT License.\nAnd after.", ["MIT"]),
    ("no full stop here\nAll rights reserved", ["All-Rights-Reserved"]),
    ("Licensed under CC BY-NC 4.0. This work is licensed under the GNU General Public License, version 3.", ["CC-BY-NC-4.0", "GPL-3.0"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]), ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", ["GPL-2.0-only", "MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    (f"MIT License\n\n{HOLDER}", ["MIT"]), (f"MIT License\n\n{HOLDER}\n\n{MIT}", ["MIT"]), ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("License: Apache-2.0", ["Apache-2.0"]), ("License: GPLv3", ["GPL-3.0"]), ("License: BSD-3-Clause", ["BSD-3-Clause"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["GPL-3.0"]), ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    (comment(GPL), ["GPL-3.0"]), (GPL.replace("version 3", "version 2"), ["GPL-2.0"]), (LGPL, ["LGPL-2.1"]), (UNLICENSE, ["Unlicense"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]), (EPL, ["EPL-2.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
     "file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ("Not licensed under CC BY.", []), ("It isn't released under the MIT license.", []), ("It is licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
    ("words " * 5_000 + "and then it was released under the MIT license " + "words " * 5_000, ["MIT"]),
    ("In no event shall the authors " * 3_000, []),
    ("He has a licence to drive. The MIT license is short.", []), ("", []), (None, []),
]

# The shortest forms of every known sentence.
EXAMPLES = {
    "name MIT": ["Released under MIT.", "This code is available under the _MIT_"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                   "of the Software."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided"],
    "as-is": ['The software is provided "as is", without warranty of any kind, express'],
    "no-liability": ["In no event shall the authors be liable for any claim."],
    "name Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "apache2-comply": ["you may not use this file except in compliance with the License."],
    "apache2-copy": ["You may obtain a copy of the License at"],
    "apache2-basis": ["Unless required by applicable law or agreed to in writing, software distributed under the License is "
                      'distributed on an "AS IS" BASIS, without'],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this"],
    "bsd-endorse": ["Neither the name of X may be used to endorse or promote products derived from this software without"],
    "bsd-as-is": ['This software is provided by the copyright holders and contributors "as is" and'],
    "name BSD-3-Clause": ["Released under the 3-clause BSD.", "distributed under the New BSD"],
    "name BSD-2-Clause": ["Released under the 2-clause BSD.", "distributed under the simplified BSD"],
    "name GPL-3.0": ["This project is released under the GPL v3.", "distributed under the GNU GPL 3.0"],
    "name GPL-2.0": ["This project is released under the GPL v2.", "distributed under the GNU GPL 2 or later"],
    "gpl-grant 3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                  "License as published by the Free Software Foundation, either version 3 of the License, or"],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without"],
    "gpl-received": ["You should have received a copy of the GNU General Public License along with this program."],
    "name LGPL": ["Released under the GNU Lesser General Public License"],
    "name AGPL": ["Released under the GNU Affero General Public License"],
    "mpl-name 2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "mpl-copy": ["If a copy of the MPL was not distributed with this file, You can obtain one at https"],
    "name CC0": ["Released under CC0."], "public-domain": ["Placed in the public\ndomain"], "name ISC": ["License: ISC"], "name BSD": ["Licensed under the BSD license"],
    "name MPL": ["Licensed under the MPL"], "name EPL": ["License: EPL"], "name BSL": ["Distributed under the Boost Software License"],
    "name Unlicense": ["Released under the Unlicense"], "unlicense-grant": [UNLICENSE], "lgpl-grant 2.1": [LGPL],
    "agpl-grant 3.0": [GPL.split("\n\n")[0].replace("GNU", "GNU Affero")],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                    "accompanying documentation covered by this license"],
    "name CC-BY-NC-ND": ["licensed under CC BY-NC-ND"], "name CC-BY-NC-SA": ["licensed under CC BY-NC-SA"], "name CC-BY-NC": ["licensed under CC BY-NC"],
    "name CC-BY-SA": ["licensed under CC BY-SA"], "name CC-BY-ND": ["licensed under CC BY-ND"], "name CC-BY": ["licensed under CC BY"],
    "reserved": ["All rights\nreserved"],
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_every_known_sentence_is_recognised(name):
    assert [scan.sentence_ids(example) for example in EXAMPLES[name]] == [[(0, name)]] * len(EXAMPLES[name])


def test_every_known_sentence_has_an_example():
    tried = {name.removeprefix("name ").split(" ")[0] for name in EXAMPLES}
    assert scan.SENTENCES.keys() <= tried
    assert all(any(name.startswith(known) for name in tried) for known in scan.NAMES)


@pytest.mark.parametrize("text, names", CASES)
def test_statements(text, names):
    assert [s["license"] for s in scan.licenses(scan.sentence_ids(text or ""))] == names


def test_a_longer_rule_uses_up_its_sentences():
    found = [(i, name) for i, name in enumerate(["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is", "name MIT"])]
    assert [(s["license"], s["first"]) for s in scan.licenses(found)] == [("BSD-3-Clause", 0), ("MIT", 5)]


def test_every_rule_names_known_sentences():
    assert {name for _, rule in scan.RULES for name in rule} <= scan.SENTENCES.keys() | {"name"}


def test_odd_rows(odd_documents, no_documents):
    assert all(r[0] == [] for r in odd_documents.select(scan.license_statements(F.col("text"))).collect())
    assert no_documents.select(scan.license_statements(F.col("text"))).count() == 0
