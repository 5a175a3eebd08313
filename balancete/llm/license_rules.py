"""Signature rules for detecting licenses and rights notices, in priority order.

Each line is `label ; keywords ; pattern`. Patterns match whole words in normalised text (lower-case words
separated by single spaces), so `GPL-3.0` becomes `gpl 3 0`. A rule is evaluated only on texts that contain all
of its keywords; a slash separates alternatives. The label `-` marks a false positive, i.e. wording that mentions
a license without granting it: the rule emits no label and suppresses any match nested inside its own.
"""

# Regex fragments substituted for the upper-case placeholders in patterns.
MACROS = {
    "LICENSE": r"licen[sc]e",
    "UNDER": r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?",
    "VERSION": r"(?:version |ver |v |v)?",
    "LATER": r"(?: 0)?(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "FSF": r"(?:as published by the free software foundation )?(?:either )?",
    "COMMONS": r"creative commons (?:licen[sc]e )?",
    "NONCOMMERCIAL": r"non ?commercial",
    "SHAREALIKE": r"share ?alike",
    "NODERIVS": r"no ?deriv(?:s|atives|ative works)",
    "GAP": r"(?:[^ ]+ ){0,12}?",
}

# Literal phrases that are always reported, even when nested inside a more specific detection.
BASE_RULES = """
cc-by ; cc by ; cc by
gpl ; general public license ; general public license
reserved ; reserved all rights ; all rights reserved
"""

NEGATION_RULES = """
- ; domain public not ; not (?:yet )?(?:in|part of) the public domain
- ; gpl not ; not UNDER(?:gnu )?gpl
- ; license/licence mit not ; not UNDERmit LICENSE
- ; apache not ; not UNDERapache LICENSE(?: VERSION2(?: 0)?)?
- ; commons creative not ; not UNDERcreative commons(?: LICENSE)?
- ; compatible/incompatible gpl ; gpl (?:in)?compatible|(?:in)?compatible with the (?:gnu )?gpl
"""

# Excerpts from license texts and standard headers.
LICENSE_TEXT_RULES = """
mit ; hereby granted obtaining ; permission is hereby granted free of charge to any person obtaining a copy of this software
mit ; substantial portions notice ; this permission notice shall be included in all copies or substantial portions of the software
bsl-1.0 ; hereby organization obtaining ; permission is hereby granted free of charge to any person or organization obtaining a copy
ofl ; font hereby obtaining ; permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl ; font sold neither ; neither the font software nor any of its individual components GAPmay be sold by itself
unicode ; obtaining data files ; to any person obtaining a copy of (?:the unicode )?data files
ncsa ; deal restriction ; to deal with the software without restriction
x11 ; consortium advertising ; the name of the x consortium shall not be used in advertising
isc ; hereby fee distribute ; permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
postgresql ; hereby agreement fee ; for any purpose without fee and without a written agreement is hereby granted
hpnd ; hereby documentation fee ; this software and its documentation for any purpose (?:and without fee is hereby granted|is hereby granted without fee)
bsd-4-clause ; advertising mentioning ; all advertising materials mentioning features or use of this software must display
bsd-3-clause ; endorse promote derived ; be used to endorse or promote products derived from this software without specific prior written permission
bsd ; redistribution binary forms ; redistribution and use in source and binary forms with or without modification are permitted
bsd ; redistributions retain ; redistributions of source code must retain the above copyright notice
zlib ; misrepresented origin ; the origin of this software must not be misrepresented
zlib ; plainly altered ; altered source versions must be plainly marked as such
unlicense ; unencumbered ; this is free and unencumbered software released into the public domain
cc0 ; waived neighboring ; has waived all copyright and related or neighboring rights
cc0 ; dedicated neighboring ; dedicated all copyright and related and neighboring rights GAPto the public domain
beerware ; beer stuff ; you think this stuff is worth it you can buy me a beer
json ; evil software ; the software shall be used for good not evil
fsfap ; royalty medium ; are permitted in any medium without royalty provided the copyright notice and this notice are preserved
fsful ; unlimited foundation ; free software foundation gives unlimited permission to copy
blessing ; blessing legal ; in place of a legal notice here is a blessing
openssl ; openssl developed ; this product includes software developed by the openssl project
apache-2.0 ; apache asf ; licensed to the apache software foundation asf under one or more contributor license agreements
mpl-2.0 ; mozilla form ; this source code form is subject to the terms of the mozilla public license v 2 0
gfdl ; invariant cover ; with no invariant sections (?:with )?no front cover texts
gpl-exception ; independent modules link ; give you permission to link this library with independent modules
"""

# License URLs.
URL_RULES = """
cc-by-nc-nd ; creativecommons ; creativecommons org licenses by nc nd
cc-by-nc-sa ; creativecommons ; creativecommons org licenses by nc sa
cc-by-nc ; creativecommons ; creativecommons org licenses by nc
cc-by-nd ; creativecommons ; creativecommons org licenses by nd
cc-by-sa ; creativecommons ; creativecommons org licenses by sa
cc-by ; creativecommons ; creativecommons org licenses by
cc0 ; creativecommons ; creativecommons org publicdomain zero
public-domain ; creativecommons ; creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0 ; apache licenses ; apache org licenses license 2 0
agpl ; gnu licenses ; gnu org licenses agpl
lgpl ; gnu org ; gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
gfdl ; gnu org ; gnu org (?:licenses|copyleft) (?:old licenses )?fdl
gpl ; gnu org ; gnu org (?:licenses|copyleft) (?:old licenses )?gpl
mit ; opensource mit ; opensource org licenses? mit
bsd ; opensource bsd ; opensource org licenses? bsd license
isc ; opensource isc ; opensource org licenses? isc
mpl-2.0 ; mozilla mpl ; mozilla org (?:en us )?mpl 2 0
epl-2.0 ; eclipse legal ; eclipse org legal epl (?:2 0|v20)
epl-1.0 ; eclipse legal ; eclipse org legal epl v10
bsl-1.0 ; boost org ; boost org license 1 0
unlicense ; unlicense org ; unlicense org
odbl ; opendatacommons ; opendatacommons org licenses odbl
odc-by ; opendatacommons ; opendatacommons org licenses by
pddl ; opendatacommons ; opendatacommons org licenses pddl
ofl ; sil/openfontlicense org ; scripts sil org ofl|openfontlicense org
lppl ; lppl latex ; latex project org lppl
"""

# License names with a version or variant.
VERSION_RULES = """
agpl-3.0-or-later ; affero ; (?:gnu )?affero general public LICENSE FSFVERSION3LATER
agpl-3.0-or-later ; agpl/agplv3 ; agpl(?: VERSION|v)3LATER
agpl-3.0 ; affero ; (?:gnu )?affero (?:general public LICENSE|gpl) FSFVERSION3
agpl-3.0 ; agpl/agplv3/agpl3 ; agpl(?: VERSION|v?)3
agpl-1.0 ; agpl/agplv1 ; agpl(?: VERSION|v)1
lgpl-3.0-or-later ; lesser general ; (?:gnu )?lesser general public LICENSE FSFVERSION3LATER
lgpl-3.0-or-later ; lgpl/lgplv3 ; lgpl(?: VERSION|v)3LATER
lgpl-2.1-or-later ; lesser general ; (?:gnu )?lesser general public LICENSE FSFVERSION2 1LATER
lgpl-2.1-or-later ; lgpl/lgplv2 ; lgpl(?: VERSION|v)2 1LATER
lgpl-2.0-or-later ; library general public ; (?:gnu )?library general public LICENSE FSFVERSION2LATER
lgpl-3.0 ; lesser general ; (?:gnu )?lesser general public LICENSE FSFVERSION3
lgpl-3.0 ; lgpl/lgplv3/lgpl3 ; lgpl(?: VERSION|v?)3
lgpl-2.1 ; lesser general ; (?:gnu )?lesser general public LICENSE FSFVERSION2 1
lgpl-2.1 ; lgpl/lgplv2/lgpl2 ; lgpl(?: VERSION|v?)2 1
lgpl-2.0 ; library general public ; (?:gnu )?library general public LICENSE FSFVERSION2
lgpl-2.0 ; lgpl/lgplv2/lgpl2 ; lgpl(?: VERSION|v?)2
gpl-3.0-or-later ; general public ; (?:gnu )?general public LICENSE FSFVERSION3LATER
gpl-3.0-or-later ; gpl/gplv3 ; (?:gnu )?gpl(?: VERSION|v)3LATER
gpl-2.0-or-later ; general public ; (?:gnu )?general public LICENSE FSFVERSION2LATER
gpl-2.0-or-later ; gpl/gplv2 ; (?:gnu )?gpl(?: VERSION|v)2LATER
gpl-3.0 ; general public ; (?:gnu )?general public LICENSE (?:gpl )?FSFVERSION3
gpl-3.0 ; gnu general version ; version 3 of the gnu general public LICENSE
gpl-3.0 ; gpl/gplv3/gpl3 ; (?:gnu )?gpl(?: VERSION|v?)3
gpl-2.0 ; general public ; (?:gnu )?general public LICENSE (?:gpl )?FSFVERSION2
gpl-2.0 ; gnu general version ; version 2 of the gnu general public LICENSE
gpl-2.0 ; gpl/gplv2/gpl2 ; (?:gnu )?gpl(?: VERSION|v?)2
gpl-1.0 ; general public version ; (?:gnu )?general public LICENSE FSFversion 1
gfdl-1.3 ; documentation/gfdl ; (?:gnu free documentation LICENSE|gfdl) VERSION1 3
gfdl-1.2 ; documentation/gfdl ; (?:gnu free documentation LICENSE|gfdl) VERSION1 2
gfdl-1.1 ; documentation/gfdl ; (?:gnu free documentation LICENSE|gfdl) VERSION1 1
apache-2.0 ; apache license/licence ; apache (?:software )?LICENSE VERSION2(?: 0)?
apache-2.0 ; apache ; (?:UNDER|LICENSE (?:identifier )?)apache VERSION2(?: 0)?|apache VERSION2(?: 0)? LICENSEd?
apache-1.1 ; apache ; apache (?:software )?LICENSE VERSION1 1|identifier apache 1 1
apache-1.0 ; apache ; apache (?:software )?LICENSE VERSION1 0|identifier apache 1 0
mpl-2.0 ; mozilla/mpl ; (?:mozilla public LICENSE|mpl) VERSION2 0
mpl-1.1 ; mozilla/mpl ; (?:mozilla public LICENSE|mpl) VERSION1 1
mpl-1.0 ; mozilla/mpl ; (?:mozilla public LICENSE|mpl) VERSION1 0
epl-2.0 ; eclipse/epl ; (?:eclipse public LICENSE|epl) VERSION2 0
epl-1.0 ; eclipse/epl ; (?:eclipse public LICENSE|epl) VERSION1 0
eupl-1.2 ; eupl/european ; (?:european union public LICENSE|eupl) VERSION1 2
eupl-1.1 ; eupl/european ; (?:european union public LICENSE|eupl) VERSION1 1
cddl-1.1 ; cddl/distribution ; (?:common development and distribution LICENSE|cddl) VERSION1 1
cddl-1.0 ; cddl/distribution ; (?:common development and distribution LICENSE|cddl) VERSION1 0
artistic-2.0 ; artistic ; artistic (?:LICENSE )?VERSION2 0
artistic-1.0 ; artistic ; artistic (?:LICENSE )?VERSION1 0
bsd-4-clause ; bsd ; bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE
bsd-3-clause-clear ; bsd clear ; bsd 3 clause clear|clear bsd LICENSE
bsd-3-clause ; bsd ; bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd LICENSE
bsd-2-clause-patent ; bsd patent ; bsd (?:2 clause )?(?:plus )?patent
bsd-2-clause ; bsd/freebsd ; bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified bsd|freebsd) LICENSE
0bsd ; bsd/0bsd ; 0bsd|bsd (?:0|zero) clause|zero clause bsd
mit-0 ; attribution/license/licence mit ; mit no attribution|mit 0 LICENSE|LICENSE (?:identifier )?mit 0
ofl-1.1 ; font/ofl ; (?:(?:sil )?open font LICENSE|ofl) VERSION1 1
bsl-1.0 ; boost/bsl ; boost software LICENSE|bsl 1 0
busl-1.1 ; business/busl ; business source LICENSE|busl 1 1
elastic-2.0 ; elastic/elv2 ; elastic LICENSE VERSION2(?: 0)?|elv2
python-2.0 ; python/psf ; python software foundation LICENSE|psf (?:LICENSE|2 0)
cecill-b ; cecill ; cecill b
cecill-c ; cecill ; cecill c
cc-by-nc-nd ; cc nc nd ; cc by nc nd
cc-by-nc-sa ; cc nc sa ; cc by nc sa
cc-by-nc ; cc nc ; cc by nc
cc-by-nd ; cc nd ; cc by nd
cc-by-sa ; cc sa ; cc by sa
cc-by-nc-nd ; attribution ; (?:COMMONS)?attribution NONCOMMERCIAL NODERIVS
cc-by-nc-sa ; attribution ; (?:COMMONS)?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc ; attribution ; (?:COMMONS)?attribution NONCOMMERCIAL
cc-by-nd ; attribution ; (?:COMMONS)?attribution NODERIVS
cc-by-sa ; attribution ; (?:COMMONS)?attribution SHAREALIKE
cc-by ; attribution ; COMMONSattribution|attribution [2-4] [05] (?:international|unported|generic)
cc-by-nc-nd ; namensnennung ; (?:COMMONS)?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa ; namensnennung ; (?:COMMONS)?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc ; namensnennung ; (?:COMMONS)?namensnennung nicht ?kommerziell
cc-by-nd ; namensnennung ; (?:COMMONS)?namensnennung keine ?bearbeitung(?:en)?
cc-by-sa ; namensnennung ; (?:COMMONS)?namensnennung weitergabe unter gleichen bedingungen
cc-by ; namensnennung commons ; creative commons (?:lizenz )?namensnennung
cc-by-nc-nd ; commerciale modification ; (?:COMMONS)?attribution pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-sa ; commerciale partage ; (?:COMMONS)?attribution pas d(?: |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc ; commerciale attribution ; (?:COMMONS)?attribution pas d(?: |’)utilisation commerciale
cc-by-nd ; attribution modification ; (?:COMMONS)?attribution pas de modification
cc-by-sa ; attribution partage ; (?:COMMONS)?attribution partage dans les mêmes conditions
cc-by-nc-nd ; atribución/reconocimiento ; (?:COMMONS)?(?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa ; atribución/reconocimiento ; (?:COMMONS)?(?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc ; atribución/reconocimiento ; (?:COMMONS)?(?:atribución|reconocimiento) no ?comercial
cc-by-nd ; atribución/reconocimiento ; (?:COMMONS)?(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-sa ; atribución/reconocimiento ; (?:COMMONS)?(?:atribución|reconocimiento) compartir ?igual
cc-by ; atribución/reconocimiento/atribuição commons ; COMMONS(?:atribución|reconocimiento|atribuição)
cc-by-nc ; atribuição ; (?:COMMONS)?atribuição não ?comercial
cc-by-sa ; atribuição ; (?:COMMONS)?atribuição compartilha ?igual
cc0 ; cc0/zero ; cc0|(?:cc|creative commons) zero
cdla-permissive ; permissive ; (?:cdla|community data LICENSE agreement) permissive
cdla-sharing ; sharing cdla/agreement ; (?:cdla|community data LICENSE agreement) sharing
polyform-noncommercial ; polyform ; polyform NONCOMMERCIAL
polyform-small-business ; polyform ; polyform small business
ogl-canada ; government canada ; open government LICENSE canada
dl-de-by ; datenlizenz ; datenlizenz deutschland namensnennung
dl-de-zero ; datenlizenz ; datenlizenz deutschland zero
"""

# License names without a version.
NAME_RULES = """
agpl ; affero ; (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl ; lesser/library ; (?:gnu )?(?:lesser|library) (?:general public LICENSE|gpl)
gpl ; gnu ; gnu (?:(?:general )?public LICENSE|gpl)
gpl ; licence general public ; general public licence
gpl ; publique générale ; licence publique générale
gpl ; pública general/geral ; licencia pública general|licença pública geral
gfdl ; gnu ; gnu (?:free documentation LICENSE|fdl)
mit ; license/licence/licensed/licenced/lizenz mit ; mit (?:x11 |style )?(?:LICENSEd?|lizenz)
mit ; license/licence/licencia/licença mit ; (?:LICENSE(?: identifier)?|licencia|licença) mit
mit ; under mit ; UNDERmit(?! 0| no )
mit ; expat ; expat LICENSE
x11 ; x11 ; x11 LICENSE
apache ; apache ; apache (?:software )?LICENSE
bsd ; bsd ; bsd (?:style |like )?LICENSEd?|LICENSE bsd
isc ; isc ; isc LICENSE|LICENSE (?:identifier )?isc
zlib ; zlib ; zlib (?:libpng )?LICENSE|LICENSE (?:identifier )?zlib
libpng ; libpng ; libpng LICENSE
mpl ; mozilla ; mozilla public LICENSE
npl ; netscape ; netscape public LICENSE
epl ; eclipse ; eclipse public LICENSE
edl ; eclipse ; eclipse distribution LICENSE
cpl ; common public ; common public LICENSE
cpal ; attribution common ; common public attribution LICENSE
cddl ; distribution development common ; common development and distribution LICENSE
eupl ; european union ; european union public LICENSE
osl ; software open ; open software LICENSE
afl ; academic free ; academic free LICENSE
ecl ; educational community ; educational community LICENSE
artistic ; perl ; perl artistic LICENSE|same terms as perl itself
ms-pl ; microsoft/ms ; microsoft public LICENSE|ms pl LICENSE
ms-rl ; microsoft/ms ; microsoft reciprocal LICENSE|ms rl LICENSE
apsl ; apple source ; apple public source LICENSE
ipl ; ibm public ; ibm public LICENSE
spl ; sun public ; sun public LICENSE
sissl ; sun industry ; sun industry standards source LICENSE
qpl ; q public ; q public LICENSE
rpl ; reciprocal ; reciprocal public LICENSE
upl ; permissive universal ; universal permissive LICENSE
ncsa ; ncsa ; ncsa (?:open source )?LICENSE
nasa ; nasa agreement ; nasa open source agreement
postgresql ; postgresql ; postgresql LICENSE
php ; php license/licence ; php LICENSE
ruby ; ruby ; ruby LICENSE|same terms as ruby
zpl ; zope ; zope public LICENSE
vim ; vim ; vim LICENSE
openssl ; openssl/ssleay ; (?:openssl|ssleay) LICENSE
oldap ; openldap ; openldap public LICENSE
sleepycat ; sleepycat ; sleepycat (?:public )?LICENSE
erlang ; erlang ; erlang public LICENSE
ftl ; freetype ; freetype (?:project )?LICENSE
w3c ; w3c ; w3c (?:software (?:and document |notice and )?|document )LICENSE
unicode ; unicode ; unicode (?:inc )?LICENSE
lppl ; latex ; latex project public LICENSE
ofl ; font open ; (?:sil )?open font LICENSE
ufl ; ubuntu font ; ubuntu font LICENSE
cecill ; cecill ; cecill
mulanpsl ; mulan/mulanpsl ; mulan (?:permissive software LICENSE|psl)|mulanpsl
blueoak ; oak model ; blue oak model LICENSE
cern-ohl ; cern ; cern (?:open hardware LICENSE|ohl)
unlicense ; unlicense ; (?:the|LICENSE|identifier) unlicense
wtfpl ; wtfpl ; wtfpl
beerware ; beerware/ware ; beer ?ware LICENSE
sspl ; server side public ; server side public LICENSE
elastic ; elastic ; elastic LICENSE
fsl ; functional source ; functional source LICENSE
commons-clause ; clause commons ; commons clause
hippocratic ; hippocratic ; hippocratic LICENSE
openrail ; openrail/rail/responsible ; openrail|open rail m|responsible ai LICENSE
odbl ; database/odbl ; open database LICENSE|odbl
odc-by ; attribution/odc ; open data commons attribution|odc by
pddl ; dedication domain ; public domain dedication (?:and )?LICENSE
ogl-uk ; government open ; open government LICENSE
opl-uk ; parliament open ; open parliament LICENSE
etalab ; ouverte/etalab ; licence ouverte|etalab 2 0
nlod ; norwegian ; norwegian LICENSE for open government data
iodl ; italian data ; italian open data LICENSE
opl ; publication/content open ; open (?:publication|content) LICENSE
open-game ; game open ; open game LICENSE
fal ; art license/licence ; free art LICENSE|licence art libre
gpl-exception ; exception ; (?:classpath|gcc runtime library|autoconf|bison) exception
public-domain ; domain public ; (?:released|placed|dedicated|donated|put) (?:in|into|to) the public domain
public-domain ; domain public ; (?:work|file|code|text|image|book|software|material) is in the public domain
public-domain ; domain mark ; public domain mark
us-government ; government work ; work of the (?:united states|u s|us) (?:federal )?government
"""

# Rights reservations and usage restrictions.
RESTRICTION_RULES = """
reserved ; vorbehalten ; alle rechte vorbehalten
reserved ; droits tous ; tous droits r(?:é|É|e)serv(?:é|É|e)s
reserved ; derechos reservados ; todos los derechos reservados|reservados todos los derechos
reserved ; direitos reservados ; todos os direitos reservados
reserved ; diritti riservati ; tutti i diritti (?:sono )?riservati
reserved ; voorbehouden ; alle rechten voorbehouden
reserved ; zastrzeżone ; wszelkie prawa zastrzeżone
reserved ; защищены ; (?:В|в)се права защищены
no-reproduction ; reproduced part ; no part of this GAPmay be reproduced
no-reproduction ; redistributed may ; may not be (?:published broadcast rewritten|copied|reproduced) or redistributed
no-reproduction ; prohibited ; unauthori[sz]ed (?:copying|reproduction|distribution) GAPis (?:strictly )?prohibited
no-reproduction ; interdite ; reproduction (?:même partielle )?(?:est )?(?:strictement )?interdite
no-reproduction ; prohibida reproducción ; prohibida (?:su|la) reproducción
no-reproduction ; nachdruck ; nachdruck (?:auch auszugsweise )?(?:verboten|nur mit genehmigung)
no-training ; train/training used not ; (?:may|must|shall) not be used (?:to train|for training) GAP(?:ai|artificial intelligence|machine learning|language models?)
no-training ; mining reserved ; text and data mining GAP(?:is|are) (?:expressly )?reserved
non-commercial ; only commercial/noncommercial ; for (?:personal (?:and )?)?NONCOMMERCIAL (?:use|purposes) only
research-only ; only research/academic/educational ; for (?:research|academic|educational) (?:use|purposes) only
proprietary ; proprietary confidential ; proprietary and confidential|confidential and proprietary
proprietary ; agreement user ; end user LICENSE agreement
permission-only ; permission reprinted/reproduced/republished ; (?:reprinted|reproduced|republished) (?:with|by) (?:kind )?permission
"""

# Low-confidence mentions of a license or copyright.
MENTION_RULES = """
agpl ; agpl ; agpl
lgpl ; lgpl ; lgpl
gpl ; gpl ; gpl
gfdl ; gfdl ; gfdl
eupl ; eupl ; eupl
cddl ; cddl ; cddl
sspl ; sspl ; sspl
creative-commons ; commons creative ; creative commons
some-rights-reserved ; reserved some ; some rights reserved
crown-copyright ; crown copyright ; crown copyright
copyright ; copyright ; copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright ; © ; © (?:19|20)[0-9]{2}
public-domain ; domain public ; public domain
public-domain ; gemeinfrei/domaine/dominio ; gemeinfrei|domaine public|dominio público
"""

# Rule groups in priority order, each with the confidence assigned to its detections.
RULE_GROUPS = (
    (NEGATION_RULES, 0.0),
    (LICENSE_TEXT_RULES, 1.0),
    (VERSION_RULES, 0.95),
    (URL_RULES, 0.95),
    (NAME_RULES, 0.85),
    (BASE_RULES, 0.75),
    (RESTRICTION_RULES, 0.75),
    (MENTION_RULES, 0.4),
)
