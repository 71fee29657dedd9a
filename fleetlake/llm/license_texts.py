"""Signatures of license notices: short identifiers, short names and telling sentences.

All are written as words in lower case with one blank between them, the form in which
texts are searched: ``BSD-3-Clause`` reads ``bsd 3 clause``.
"""

# Identifiers that may follow "SPDX-License-Identifier:".
IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0
Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear
BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0
CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 curl ECL-2.0
EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2-or-later GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-only
GPL-1.0-or-later GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later HPND
ICU IJG IPL-1.0 ISC LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only
LGPL-3.0-or-later Libpng LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0
OFL-1.1 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-3.0 Unlicense
UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1
""".split()

# label | keyword that a text must contain | pattern. The first that fit a place equally well win.
SENTENCES = """
gpl-2.0-or-later | gnu | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | gnu | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1-or-later | gnu | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later | gnu | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0-or-later | gnu | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-only | gnu | gnu general public license version 2 (?:only )?as published by the free software foundation
gpl | gnu | you should have received a copy of the gnu general public license
lgpl | gnu | you should have received a copy of the gnu (?:lesser|library) general public license
agpl | gnu | you should have received a copy of the gnu affero general public license
gpl | gpl | (?:under|uses|using|is) (?:the )?gpl
gpl-2.0 | gplv2 | gplv2
gpl-2.0-or-later | gplv2 | gplv2 or later
gpl-3.0 | gplv3 | gplv3
gpl-3.0-or-later | gplv3 | gplv3 or later
gpl-2.0 | gpl | gpl (?:v2|version 2|2)(?: 0)?
gpl-3.0 | gpl | gpl (?:v3|version 3|3)(?: 0)?
gpl-3.0-only | gpl | gpl 3 0 only
gpl-3.0-or-later | gpl | gpl 3 0 or later
lgpl-2.1 | lgplv2 | lgplv2(?: 1)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl | lgpl | lgpl(?: licen[cs]ed?)?
agpl-3.0 | agplv3 | agplv3
agpl | agpl | agpl(?: licen[cs]ed?)?
apache-2.0 | apache | apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | agreed | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0 | apache | (?:under|license) (?:the )?apache (?:v2|2|2 0)
apache-2.0 | apache | apache 2 0 licen[cs]ed?
apache-1.1 | apache | this product includes software developed by the apache software foundation
mit | obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | mit | (?:under|license) (?:the )?mit
mit | mit | mit licen[cs]ed
mit | expat | expat licen[cs]e
boost-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
isc | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd | hereby | permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
postgresql | hereby | for any purpose without fee and without a written agreement is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-2-clause | bsd | bsd (?:2|two) clause(?: licen[cs]ed?)?
bsd-3-clause | bsd | bsd (?:3|three) clause(?: licen[cs]ed?)?
bsd-4-clause | bsd | bsd (?:4|four) clause(?: licen[cs]ed?)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd licen[cs]e
bsd-2-clause | bsd | (?:simplified|freebsd) bsd licen[cs]e
bsd | bsd | bsd (?:style licen[cs]e|licen[cs]ed)
zlib | liable | without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | eclipse | made available under the terms of the eclipse public license v1 0
epl-2.0 | eclipse | made available under the terms of the eclipse public license (?:v 2 0|v2 0|2 0)
cddl | distribution | common development and distribution license
cpl-1.0 | common | common public license(?: version)? 1 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
public-domain | domain | (?:released|placed|dedicated|is) (?:into|in|to) the public domain
cc0-1.0 | waived | has waived all copyright and related or neighboring rights
cc-by-sa | sharealike | creative commons attribution sharealike
cc-by-sa | alike | creative commons attribution share alike
cc-by-nc | noncommercial | creative commons attribution noncommercial
cc-by-nc | commercial | creative commons attribution non commercial
cc-by-nc-sa | sharealike | creative commons attribution non ?commercial sharealike
cc-by-nc-nd | noderivatives | creative commons attribution non ?commercial noderivatives
cc-by-nd | noderivatives | creative commons attribution noderivatives
ofl-1.1 | sil | sil open font licen[cs]e(?: version 1 1)?
artistic | artistic | same terms as perl itself under the artistic license
perl | perl | under the same terms as perl itself
python | psf | psf license agreement for python
openssl | openssl | this product includes software developed by the openssl project
php | php | php license(?: version)? 3 0(?:1)?
ncsa | ncsa | university of illinois ncsa open source license
json | evil | license the software shall be used for good not evil
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
busl-1.1 | business | business source license(?: 1 1)?
sspl-1.0 | server | server side public license
elastic-2.0 | elastic | elastic license(?: 2 0| v2)?
commons-clause | commons | commons clause license condition
mulan-2.0 | mulan | mulan psl v2
cecill | cecill | cecill(?: free software)? license
afl | academic | academic free license
osl | open | open software license
ecl | educational | educational community license
lppl | latex | latex project public license
qpl | public | q public license
w3c | w3c | w3c software(?: notice and)? license
upl | universal | universal permissive license
llama | llama | llama (?:[0-9] )*community license
openrail | openrail | openrail(?: m)? license
""".strip().splitlines()
