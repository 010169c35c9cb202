"""The signatures of licence notices, in order of precedence.

Patterns see a text as its lower-case words with single spaces between them:
``Apache License, Version 2.0`` reads ``apache license version 2 0``. Each line
of ``LICENSES`` holds a label, the word without which its patterns cannot match,
and the pattern of its name. Special forms stand before the general ones. Every
licence gives four rules: its SPDX tag, its address at spdx.org or
opensource.org, a notice that puts something under it, and its bare name.
"""

from __future__ import annotations

import re
from typing import NamedTuple

LICENSES = """
agpl-3.0 | affero | (?:gnu )?affero general public license(?: version| v)? v?3(?: 0)?
agpl | affero | (?:gnu )?affero general public license
agpl | agpl | (?:gnu )?agpl(?: ?v?3)?
lgpl-2.0 | library | gnu library general public license(?: version)?(?: 2(?: 0)?)?
lgpl-2.1 | lesser | gnu lesser general public license(?: version| v)? v?2 1
lgpl-3.0 | lesser | gnu lesser general public license(?: version| v)? v?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | lgpl | (?:gnu )?lgpl
gpl-1.0 | gnu | gnu general public license(?: version| v)? v?1(?: 0)?
gpl-2.0 | gnu | gnu general public license(?: version| v)? v?2(?: 0)?
gpl-3.0 | gnu | gnu general public license(?: version| v)? v?3(?: 0)?
gpl | gnu | gnu general public license
gpl-2.0 | gpl | gpl v?2(?: 0)?
gpl-3.0 | gpl | gpl v?3(?: 0)?
gpl | gpl | gnu gpl
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
gfdl | documentation | gnu free documentation license(?: version 1 [123])?
apache-1.0 | apache | apache (?:software )?license(?: version)? 1 0
apache-1.1 | apache | apache (?:software )?license(?: version)? 1 1
apache-2.0 | apache | apache (?:software )?license(?: version| v)? v?2(?: 0)?
apache | apache | apache (?:software )?license
mit-0 | mit | mit no attribution(?: license)?
mit | mit | mit license
mit | expat | expat license
0bsd | bsd | (?:zero clause bsd|bsd zero clause|bsd 0 clause)(?: license)?
bsd-2-clause | bsd | (?:simplified bsd|(?:2|two) clause bsd|bsd (?:2|two) clause)(?: license)?
bsd-3-clause | bsd | (?:(?:new|modified|revised) bsd|(?:3|three) clause bsd|bsd (?:3|three) clause)(?: license)?
bsd-4-clause | bsd | (?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause)(?: license)?
bsd | bsd | bsd (?:style )?license
isc | isc | isc license
zlib | zlib | zlib (?:libpng )?license
libpng | libpng | libpng license
boost-1.0 | boost | boost software license(?: version)?(?: 1 0)?
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
mpl-1.0 | mozilla | mozilla public license(?: version| v)? 1 0
mpl-1.1 | mozilla | mozilla public license(?: version| v)? 1 1
mpl-2.0 | mozilla | mozilla public license(?: version| v)? 2 0
mpl | mozilla | mozilla public license
epl-1.0 | eclipse | eclipse public license(?: version| v)? 1 0
epl-2.0 | eclipse | eclipse public license(?: version| v)? 2 0
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license(?: version| v)?(?: 1 0)?
cddl-1.0 | cddl | cddl(?: version)? 1 0
cddl | development | common development and distribution license
cpl-1.0 | common | common public license(?: version| v)?(?: 1 0)?
ipl-1.0 | ibm | ibm public license(?: version| v)?(?: 1 0)?
eupl-1.1 | union | european union public licen[cs]e(?: version| v)? 1 1
eupl-1.2 | union | european union public licen[cs]e(?: version| v)? 1 2
eupl | union | european union public licen[cs]e
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | commons | creative commons zero
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nc | commons | creative commons attribution non ?commercial
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by-sa | commons | creative commons attribution share ?alike
cc-by | cc | cc by
cc-by | commons | creative commons attribution
odbl-1.0 | database | open (?:data commons open )?database license
odc-by-1.0 | commons | open data commons attribution license
pddl-1.0 | dedication | public domain dedication and license
ofl-1.1 | sil | sil open font license(?: version)?(?: 1 1)?
artistic-1.0 | artistic | artistic license(?: version)? 1 0
artistic-2.0 | artistic | artistic license(?: version)? 2 0
artistic | artistic | artistic license
psf-2.0 | python | python software foundation license(?: version)?(?: 2)?
ruby | ruby | ruby license
php-3.01 | php | php license(?: version)?(?: 3 01)?
postgresql | postgresql | postgresql license
openssl | openssl | openssl license
x11 | x11 | x11 license
ncsa | ncsa | (?:university of illinois )?ncsa (?:open source )?license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
apsl-2.0 | apple | apple public source license(?: version)?(?: 2 0)?
osl-3.0 | open | open software license(?: version)?(?: 3 0)?
afl-3.0 | academic | academic free license(?: version)?(?: 3 0)?
ecl-2.0 | educational | educational community license(?: version)?(?: 2 0)?
cecill | cecill | cecill(?: (?:free software )?license)?
qpl-1.0 | qt | qt? public license(?: version)?(?: 1 0)?
sleepycat | sleepycat | sleepycat license
vim | vim | vim license
tcl | tcl | tcl(?: tk)? license
w3c | w3c | w3c (?:software )?(?:notice and )?license
unicode-3.0 | unicode | unicode license(?: v3)?
icu | icu | icu license
json | json | json license
beerware | beerware | beerware license
blueoak-1.0.0 | oak | blue oak model license(?: 1 0 0)?
upl-1.0 | universal | universal permissive license(?: version)?(?: 1 0)?
busl-1.1 | business | business source license(?: version)?(?: 1 1)?
sspl-1.0 | server | server side public license(?: version)?(?: 1)?
elastic-2.0 | elastic | elastic license(?: version)?(?: 2 0)?
openrail | openrail | (?:creativeml |bigscience )?open ?rail(?: m)?(?: license)?
ogl-uk-3.0 | government | open government licen[cs]e(?: v3 0)?
"""

# Sentences that only the licence's own text has.
CLAUSES = """
mit | sublicense | permission is hereby granted free of charge to any person obtaining a copy
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
apache | compliance | you may not use this file except in compliance with the license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
mpl | source | this source code form is subject to the terms of the mozilla public license
boost-1.0 | boost | permission is hereby granted free of charge to any person or organization obtaining a copy
public-domain | domain | (?:dedicated|released|placed) (?:in)?to the public domain
all-rights-reserved | reserved | all rights reserved
"""

UNDER = r"(?:licen[cs]ed|released|distributed|available|published|provided|shared) under (?:the )?(?:terms of )?(?:the |an? )?"


class Rule(NamedTuple):
    label: str
    form: str
    words: frozenset[bytes]  # the text must hold them all
    pattern: re.Pattern
    confidence: float


def _rule(label: str, form: str, words: list[str], pattern: str, confidence: float) -> Rule:
    return Rule(label, form, frozenset(w.encode() for w in words), re.compile(rf"(?<= )(?:{pattern})(?= )".encode()), confidence)


def _lines(table: str) -> list[list[str]]:
    return [[x.strip() for x in line.split("|", 2)] for line in table.strip().splitlines()]


def build_rules() -> list[Rule]:
    """All rules; of two that find one place, the earlier wins."""
    licenses, rules = _lines(LICENSES), []
    ids = {label: re.sub("[^a-z0-9]+", " ", label) for label, _, _ in licenses}
    rules += [_rule(i, "tag", ["spdx", "identifier"], f"spdx license identifier {words}(?: only| or later)?", 1.0) for i, words in ids.items()]
    rules += [_rule(i, "address", ["org"], f"(?:spdx|opensource) org licenses? {words}", 0.95) for i, words in ids.items()]
    rules += [_rule(label, "clause", [word], pattern, 0.9) for label, word, pattern in _lines(CLAUSES)]
    rules += [_rule(label, "notice", [word, "under"], UNDER + f"(?:{name})", 0.9) for label, word, name in licenses]
    return rules + [_rule(label, "name", [word], name, 0.6) for label, word, name in licenses]
