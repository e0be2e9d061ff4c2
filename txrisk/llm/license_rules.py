"""Signature rules for license notices, in order of priority.

Each line holds a label, a keyword and a regular expression over a text's
lower-cased words joined by single spaces, so "Apache-2.0" reads "apache 2 0".
An expression is only tried where its keyword occurs.  ``{v} `` stands for an
optional "version" or "v" and ``{later}`` for an optional "or later".
"""

from __future__ import annotations

NAMED = r"""
agpl-3.0 | affero | (gnu )?affero general public license{v} 3( 0)?{later}
agpl-1.0 | affero | affero general public license{v} 1( 0)?
agpl | affero | (gnu )?affero general public license
agpl-3.0 | agpl | agpl ?v?3( 0)?{later}
agpl | agpl | (gnu )?agpl
lgpl-3.0 | lesser | (gnu )?lesser general public license{v} 3( 0)?{later}
lgpl-2.1 | lesser | (gnu )?lesser general public license{v} 2 1{later}
lgpl | lesser | (gnu )?lesser general public license
lgpl-2.0 | library general | (gnu )?library general public license{v} 2( 0)?{later}
lgpl | library general | (gnu )?library general public license
lgpl-3.0 | lgpl | lgpl ?v?3( 0)?{later}
lgpl-2.1 | lgpl | lgpl ?v?2 1{later}
lgpl-2.0 | lgpl | lgpl ?v?2( 0)?{later}
lgpl | lgpl | (gnu )?lgpl
gpl-classpath | classpath | (gnu )?gpl ?v?2( 0)? with( the)? classpath exception
gpl-3.0 | general public | (gnu )?general public license{v} 3( 0)?{later}
gpl-2.0 | general public | (gnu )?general public license{v} 2( 0)?{later}
gpl-1.0 | general public | (gnu )?general public license{v} 1( 0)?{later}
gpl | any later version | either version \d of the license or at your option any later version
gpl-3.0 | gpl | gpl( version)? ?v?3( 0)?{later}
gpl-2.0 | gpl | gpl( version)? ?v?2( 0)?{later}
gpl-1.0 | gpl | gpl( version)? ?v?1( 0)?{later}
gpl | gpl | gpl
gfdl-1.3 | free documentation | (gnu )?free documentation license{v} 1 3{later}
gfdl-1.2 | free documentation | (gnu )?free documentation license{v} 1 2{later}
gfdl-1.1 | free documentation | (gnu )?free documentation license{v} 1 1{later}
gfdl | free documentation | (gnu )?free documentation license
apache-2.0 | apache | apache( software)? license{v} 2( 0)?
apache-1.1 | apache | apache( software)? license{v} 1 1
apache-1.0 | apache | apache( software)? license{v} 1 0
apache-2.0 | apache | apache 2 0( license)?
apache-2.0 | apache | (www )?apache org licenses license 2 0
apache | apache | apache( software)? license
mit-0 | no attribution | mit no attribution( license)?
mit | mit license | (the )?mit license
mit | opensource | opensource org licenses mit( license)?
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy
mit | above copyright notice and this permission | the above copyright notice and this permission notice shall be included in all copies
x11 | x11 license | (the )?x11 license
isc | isc license | (the )?isc license
isc | permission to use copy | permission to use copy modify and or distribute this software for any purpose
0bsd | zero clause | (bsd )?zero clause bsd( license)?
bsd-4-clause | bsd | ((4|four) clause|original) bsd( license)?
bsd-3-clause | bsd | ((3|three) clause|new|modified|revised) bsd( license)?
bsd-2-clause | bsd | ((2|two) clause|simplified|freebsd) bsd( license)?
bsd-3-clause | bsd | bsd 3 clause( license)?
bsd-2-clause | bsd | bsd 2 clause( license)?
bsd | bsd license | (the )?bsd license
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software
bsd | redistribution | redistribution and use in source and binary forms
mpl-2.0 | mozilla | mozilla public license{v} 2( 0)?
mpl-1.1 | mozilla | mozilla public license{v} 1 1
mpl-1.0 | mozilla | mozilla public license{v} 1 0
mpl | mozilla | mozilla public license
mpl-2.0 | mpl | mpl ?v?2( 0)?
mpl-1.1 | mpl | mpl ?v?1 1
epl-2.0 | eclipse | eclipse public license{v} 2( 0)?
epl-1.0 | eclipse | eclipse public license{v} 1( 0)?
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license{v} 1( 0)?
eupl-1.2 | european union | european union public licen[cs]e{v} 1 2
eupl-1.1 | european union | european union public licen[cs]e{v} 1 1
eupl | european union | european union public licen[cs]e
cddl-1.1 | common development | common development and distribution license{v} 1 1
cddl-1.0 | common development | common development and distribution license{v} 1 0
cddl | common development | common development and distribution license
cpl-1.0 | common public | common public license{v} 1( 0)?
cpal-1.0 | common public attribution | common public attribution license( version)?( 1 0)?
ipl-1.0 | ibm public | ibm public license( version)?( 1 0)?
osl-3.0 | open software license | open software license{v} 3( 0)?
osl | open software license | open software license
afl-3.0 | academic free | academic free license{v} 3( 0)?
afl | academic free | academic free license
ecl-2.0 | educational community | educational community license( version)?( 2 0)?
artistic-2.0 | artistic license | artistic license{v} 2( 0)?
artistic-1.0 | artistic license | artistic license{v} 1( 0)?
artistic | artistic license | (the )?artistic license
perl | same terms as perl | under the same terms as perl( itself)?
python-2.0 | python software foundation | python software foundation license( version)?( 2)?
ruby | ruby license | (the )?ruby license
php-3.01 | php license | php license{v} 3 01
php | php license | (the )?php license
zlib | zlib | (the )?zlib( libpng)? license
zlib | altered source versions | altered source versions must be plainly marked as such
libpng | libpng license | (the )?(png reference library|libpng) license( version 2)?
bsl-1.0 | boost software | boost software license( version)?( 1 0)?
busl-1.1 | business source | business source license( version)?( 1 1)?
sspl-1.0 | server side public | server side public license( version)?( 1)?
elastic-2.0 | elastic license | elastic license( version)?( 2 0)?
commons-clause | commons clause | commons clause( license)? condition( v1 0)?
polyform | polyform | polyform (noncommercial|small business|shield|strict|perimeter|free trial|internal use) license
postgresql | postgresql | (the )?postgresql licen[cs]e
openssl | openssl license | (the )?openssl license
curl | curl license | (the )?curl license
ncsa | university of illinois | university of illinois( ncsa)? open source license
ms-pl | microsoft public | microsoft public license
ms-rl | microsoft reciprocal | microsoft reciprocal license
qpl-1.0 | q public | q public license( version)?( 1 0)?
apsl-2.0 | apple public source | apple public source license( version)?( 2 0)?
npl | netscape public | netscape public license
spl-1.0 | sun public | sun public license( version)?( 1 0)?
intel | intel open source | intel open source license
lppl-1.3c | latex project | latex project public license{v} 1 3c?
lppl | latex project | latex project public license
ofl-1.1 | open font | (sil )?open font license( version)?( 1 1)?
ofl | reserved font name | with reserved font name
ubuntu-font | ubuntu font | ubuntu font licen[cs]e( version)?( 1 0)?
bitstream-vera | bitstream vera | bitstream vera (fonts? )?copyright
cecill-2.1 | cecill | cecill( free software license( agreement)?)?{v} 2 1
cecill-b | cecill | cecill b( license)?
cecill-c | cecill | cecill c( license)?
cecill | cecill | cecill( license)?
mulan-2.0 | mulan | mulan permissive software license( version)?( v?2)?
upl-1.0 | universal permissive | universal permissive license( version)?( v?1 0)?
unlicense | unlicense | (the unlicense|unlicense org)
unlicense | public domain | free and unencumbered software released into the public domain
public-domain | public domain | (released|placed|dedicated) (in|into|to) the public domain
wtfpl | what the fuck | do what the fuck you want to public license
beerware | beer | (the )?beer ?ware license
json | good not evil | shall be used for good not evil
odbl-1.0 | open database | (open data commons )?open database license( version)?( v?1 0)?
odbl | odbl | odbl( v?1 0)?
odc-by-1.0 | open data commons | open data commons attribution license( version)?( v?1 0)?
pddl-1.0 | public domain dedication | (open data commons )?public domain dedication and license
cdla-permissive | community data license | community data license agreement permissive( version)?( \d 0)?
cdla-sharing | community data license | community data license agreement sharing( version)?( 1 0)?
ogl-3.0 | open government | open government licen[cs]e{v} 3( 0)?
ogl | open government | open government licen[cs]e
openrail | rail | (creativeml |bigscience )?open ?rail( m)? license
open-game | open game | open game license( version)?( 1 0a?)?
free-art-1.3 | free art | free art license( 1 3)?
cc0 | universal | (creative commons )?(cc0 )?1 0 universal( public domain dedication)?
cc0 | cc0 | cc0( 1 0)?
cc-pdm | public domain mark | (creative commons )?public domain mark( 1 0)?
"""

# Terms of the attribution licenses beside "by", each with its name in full.
TERMS = {
    "nc-sa": "non ?commercial share ?alike",
    "nc-nd": "non ?commercial no ?deriv(ative)?s?( works)?",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(ative)?s?( works)?",
}
# Labels that may follow an SPDX tag in a file's head.
TAGGED = [
    "AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "GPL-3.0", "GPL-2.0", "GPL-1.0", "Apache-2.0", "Apache-1.1",
    "MIT-0", "MIT", "X11", "ISC", "0BSD", "BSD-4-Clause", "BSD-3-Clause", "BSD-2-Clause", "MPL-2.0", "MPL-1.1",
    "EPL-2.0", "EPL-1.0", "EUPL-1.2", "CDDL-1.1", "CDDL-1.0", "OSL-3.0", "AFL-3.0", "ECL-2.0", "Artistic-2.0",
    "Python-2.0", "PHP-3.01", "Zlib", "BSL-1.0", "BUSL-1.1", "SSPL-1.0", "Elastic-2.0", "PostgreSQL", "OpenSSL",
    "NCSA", "MS-PL", "OFL-1.1", "UPL-1.0", "Unlicense", "WTFPL", "ODbL-1.0",
]


def signature_rules() -> list[tuple[str, str, str]]:
    """All rules as label, keyword and expression, highest priority first."""
    rules = []
    for tag in TAGGED:
        words = tag.lower().replace("-", " ").replace(".", " ")
        rules.append((tag.lower(), "spdx", f"spdx license identifier {words}( only| or later)?"))
    for line in NAMED.strip().splitlines():
        label, keyword, body = line.split(" | ")
        body = body.replace("{v} ", "( version)? v? ?").replace("{later}", "( only| or (any )?later( version)?)?")
        rules.append((label, keyword, body))
    for terms, name in TERMS.items():
        words = terms.replace("-", " ")
        rules.append((f"cc-by-{terms}", "cc by", rf"cc by {words}( \d \d)?"))
        rules.append((f"cc-by-{terms}", "licenses by", rf"creativecommons org licenses by {words}( \d \d)?"))
        rules.append((f"cc-by-{terms}", "attribution", rf"(creative commons )?attribution {name}( \d \d)?( international| unported)?"))
    rules.append(("cc-by", "licenses by", r"creativecommons org licenses by( \d \d)?"))
    rules.append(("cc-by", "creative commons", r"creative commons attribution( \d \d)?( international| unported)?( license)?"))
    return rules
