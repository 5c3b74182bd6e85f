"""License detection: ordered signature rules behind a keyword prefilter.

A rule is one line of ``RULES``: label, priority, keyword and regular expression.
A rule's expression runs only on texts that hold its keyword.  Detections are
resolved by priority: one that lies inside a detection of higher priority, or
inside a longer one of the same priority, is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

# Priorities: 9 identifier tags, 8 full grants with a version, 7 named licenses, 5 text of a license,
# 3 general notices.  Words may be parted by white space of any kind, so texts broken into lines match.
RULES = r"""
apache-2.0 9 spdx spdx-license-identifier:\s*apache-2\.0
mit 9 spdx spdx-license-identifier:\s*mit\b(?!-)
mit-0 9 spdx spdx-license-identifier:\s*mit-0
gpl-2.0 9 spdx spdx-license-identifier:\s*gpl-2\.0(-only|-or-later|\+)?
gpl-3.0 9 spdx spdx-license-identifier:\s*gpl-3\.0(-only|-or-later|\+)?
lgpl-2.1 9 spdx spdx-license-identifier:\s*lgpl-2\.1(-only|-or-later|\+)?
lgpl-3.0 9 spdx spdx-license-identifier:\s*lgpl-3\.0(-only|-or-later|\+)?
agpl-3.0 9 spdx spdx-license-identifier:\s*agpl-3\.0(-only|-or-later|\+)?
bsd-2-clause 9 spdx spdx-license-identifier:\s*bsd-2-clause
bsd-3-clause 9 spdx spdx-license-identifier:\s*bsd-3-clause
bsd-4-clause 9 spdx spdx-license-identifier:\s*bsd-4-clause
0bsd 9 spdx spdx-license-identifier:\s*0bsd
mpl-2.0 9 spdx spdx-license-identifier:\s*mpl-2\.0
epl-2.0 9 spdx spdx-license-identifier:\s*epl-2\.0
epl-1.0 9 spdx spdx-license-identifier:\s*epl-1\.0
eupl-1.2 9 spdx spdx-license-identifier:\s*eupl-1\.2
isc 9 spdx spdx-license-identifier:\s*isc\b
zlib 9 spdx spdx-license-identifier:\s*zlib\b
bsl-1.0 9 spdx spdx-license-identifier:\s*bsl-1\.0
busl-1.1 9 spdx spdx-license-identifier:\s*busl-1\.1
cc0-1.0 9 spdx spdx-license-identifier:\s*cc0-1\.0
cc-by-4.0 9 spdx spdx-license-identifier:\s*cc-by-4\.0
cc-by-sa-4.0 9 spdx spdx-license-identifier:\s*cc-by-sa-4\.0
cc-by-nc-4.0 9 spdx spdx-license-identifier:\s*cc-by-nc-4\.0
unlicense 9 spdx spdx-license-identifier:\s*unlicense
ofl-1.1 9 spdx spdx-license-identifier:\s*ofl-1\.1
artistic-2.0 9 spdx spdx-license-identifier:\s*artistic-2\.0
postgresql 9 spdx spdx-license-identifier:\s*postgresql
python-2.0 9 spdx spdx-license-identifier:\s*(python|psf)-2\.0
wtfpl 9 spdx spdx-license-identifier:\s*wtfpl
spdx-other 6 spdx spdx-license-identifier:\s*[a-z0-9][a-z0-9.+-]*
apache-2.0 8 apache licensed\s+under\s+(the\s+)?apache\s+licen[sc]e,?\s+(version\s+|v\.?\s*)?2(\.0)?
apache-2.0 8 apache apache\s+licen[sc]e,?\s+(version\s+|v\.?\s*)2(\.0)?
apache-2.0 7 apache apache[\s-]2(\.0)?\s+licen[sc]ed?
apache-2.0 7 apache apache\.org/licenses/license-2\.0
apache-1.1 8 apache apache\s+(software\s+)?licen[sc]e,?\s+(version\s+|v\.?\s*)1\.1
apache-1.0 8 apache apache\s+(software\s+)?licen[sc]e,?\s+(version\s+|v\.?\s*)1\.0
apache 5 apache apache\s+(software\s+)?licen[sc]e
apache-2.0 5 applicable unless\s+required\s+by\s+applicable\s+law\s+or\s+agreed\s+to\s+in\s+writing
mit 8 mit (licensed|released|distributed|available)\s+under\s+(the\s+)?(terms\s+of\s+(the\s+)?)?mit\s+licen[sc]e
mit 7 mit \bmit\s+licen[sc]ed?\b
mit 7 mit licen[sc]e:?\s+mit\b
mit 7 expat expat\s+licen[sc]e
mit 7 opensource opensource\.org/licenses/mit
mit 5 permission permission\s+is\s+hereby\s+granted,\s+free\s+of\s+charge,\s+to\s+any\s+person\s+obtaining\s+a\s+copy
mit 5 substantial included\s+in\s+all\s+copies\s+or\s+substantial\s+portions\s+of\s+the\s+software
mit-0 7 mit mit\s+no\s+attribution
x11 7 x11 \bx11\s+licen[sc]e
isc 7 isc \bisc\s+licen[sc]e
isc 5 permission permission\s+to\s+use,\s+copy,\s+modify,\s+and(/or)?\s+distribute\s+this\s+software\s+for\s+any\s+purpose
agpl-3.0 8 affero affero\s+general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)3
agpl-1.0 8 affero affero\s+general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)1
agpl 7 affero (gnu\s+)?affero\s+general\s+public\s+licen[sc]e
agpl-3.0 8 agpl \bagpl[\s-]?v?3(\.0)?\b
agpl 6 agpl \bagpl\b
lgpl-3.0 8 lesser lesser\s+general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)3
lgpl-2.1 8 lesser lesser\s+general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)2\.1
lgpl-2.0 8 library library\s+general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)2
lgpl 7 lesser (gnu\s+)?lesser\s+general\s+public\s+licen[sc]e
lgpl 7 library (gnu\s+)?library\s+general\s+public\s+licen[sc]e
lgpl-3.0 8 lgpl \blgpl[\s-]?v?3(\.0)?\b
lgpl-2.1 8 lgpl \blgpl[\s-]?v?2\.1\b
lgpl 6 lgpl \blgpl\b
gpl-3.0 8 general general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)3
gpl-2.0 8 general general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)2
gpl-1.0 8 general general\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)1
gpl 5 general (gnu\s+)?general\s+public\s+licen[sc]e
gpl-3.0 8 gpl \b(gnu\s+)?gpl[\s-]?v?3(\.0)?\b
gpl-2.0 8 gpl \b(gnu\s+)?gpl[\s-]?v?2(\.0)?\b
gpl 5 gpl \bgnu\s+gpl\b
gpl 5 gpl licen[sc]ed?\s+under\s+(the\s+)?gpl\b
gpl 5 gnu gnu\.org/licenses/gpl
gpl 3 free this\s+program\s+is\s+free\s+software[;:,]?\s+you\s+can\s+redistribute\s+it
gfdl-1.3 8 documentation free\s+documentation\s+licen[sc]e,?\s+(version\s+|v\.?\s*)1\.3
gfdl-1.2 8 documentation free\s+documentation\s+licen[sc]e,?\s+(version\s+|v\.?\s*)1\.2
gfdl 7 documentation (gnu\s+)?free\s+documentation\s+licen[sc]e
bsd-2-clause 8 bsd (2|two)[\s-]clause\s+(simplified\s+)?bsd
bsd-2-clause 8 bsd bsd[\s-](2|two)[\s-]clause
bsd-2-clause 7 bsd (simplified|freebsd)\s+(bsd\s+)?licen[sc]e
bsd-3-clause 8 bsd (3|three)[\s-]clause\s+(new\s+|revised\s+)?bsd
bsd-3-clause 8 bsd bsd[\s-](3|three)[\s-]clause
bsd-3-clause 7 bsd (new|modified|revised)\s+bsd\s+licen[sc]e
bsd-4-clause 8 bsd (4|four)[\s-]clause\s+bsd
bsd-4-clause 8 bsd bsd[\s-](4|four)[\s-]clause
bsd-4-clause 7 bsd original\s+bsd\s+licen[sc]e
bsd 6 bsd \bbsd([\s-]style)?\s+licen[sc]e
0bsd 8 bsd zero[\s-]clause\s+bsd
bsd 5 redistribution redistribution\s+and\s+use\s+in\s+source\s+and\s+binary\s+forms
bsd-3-clause 5 endorse may\s+(not\s+)?be\s+used\s+to\s+endorse\s+or\s+promote\s+products\s+derived\s+from\s+this
mpl-2.0 8 mozilla mozilla\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)?2(\.0)?
mpl-1.1 8 mozilla mozilla\s+public\s+licen[sc]e,?\s+(version\s+|v\.?\s*)?1\.1
mpl 7 mozilla mozilla\s+public\s+licen[sc]e
mpl-2.0 7 mpl \bmpl[\s-]?v?2(\.0)?\b
epl-2.0 8 eclipse eclipse\s+public\s+licen[sc]e\s*(-\s*)?(version\s+|v\.?\s*)?2\.0
epl-1.0 8 eclipse eclipse\s+public\s+licen[sc]e\s*(-\s*)?(version\s+|v\.?\s*)?1\.0
epl 7 eclipse eclipse\s+public\s+licen[sc]e
edl-1.0 7 eclipse eclipse\s+distribution\s+licen[sc]e
cpl-1.0 7 common \bcommon\s+public\s+licen[sc]e
cpal-1.0 7 attribution common\s+public\s+attribution\s+licen[sc]e
cddl-1.1 8 common common\s+development\s+and\s+distribution\s+licen[sc]e.{0,20}1\.1
cddl-1.0 7 common common\s+development\s+and\s+distribution\s+licen[sc]e
cddl-1.0 6 cddl \bcddl\b
eupl-1.2 8 european european\s+union\s+public\s+licen[sc]e.{0,20}1\.2
eupl-1.1 8 european european\s+union\s+public\s+licen[sc]e.{0,20}1\.1
eupl 7 european european\s+union\s+public\s+licen[sc]e
cecill 7 cecill \bcecill(-[abc])?\b
bsl-1.0 8 boost boost\s+software\s+licen[sc]e
busl-1.1 8 business business\s+source\s+licen[sc]e
sspl-1.0 8 server server\s+side\s+public\s+licen[sc]e
elastic-2.0 8 elastic elastic\s+licen[sc]e(\s+2(\.0)?)?
confluent-community 8 confluent confluent\s+community\s+licen[sc]e
commons-clause 8 commons commons\s+clause(\s+licen[sc]e)?
polyform 8 polyform polyform\s+(noncommercial|small\s+business|shield|perimeter|strict)
zlib 7 zlib \bzlib(/libpng)?\s+licen[sc]e
zlib 5 provided this\s+software\s+is\s+provided\s+['"]?as-is['"]?,\s+without\s+any\s+express\s+or\s+implied
libpng 7 libpng \blibpng\s+licen[sc]e
openssl 7 openssl \bopenssl\s+licen[sc]e
curl 7 curl \bcurl\s+licen[sc]e
postgresql 7 postgresql \bpostgresql\s+licen[sc]e
php-3.01 7 php \bphp\s+licen[sc]e
ruby 7 ruby \bruby('s)?\s+licen[sc]e
perl 7 perl same\s+terms\s+as\s+perl(\s+itself)?
artistic-2.0 8 artistic artistic\s+licen[sc]e,?\s+(version\s+|v\.?\s*)?2(\.0)?
artistic-1.0 8 artistic artistic\s+licen[sc]e,?\s+(version\s+|v\.?\s*)?1(\.0)?
artistic 7 artistic \bartistic\s+licen[sc]e
python-2.0 7 python python\s+software\s+foundation\s+licen[sc]e
python-2.0 7 psf \bpsf\s+licen[sc]e
w3c 7 w3c \bw3c\s+(software\s+)?(notice\s+and\s+)?licen[sc]e
unicode 7 unicode \bunicode(,?\s+inc\.?)?\s+licen[sc]e
icu 7 icu \bicu\s+licen[sc]e
ncsa 7 ncsa (university\s+of\s+illinois/)?ncsa\s+open\s+source\s+licen[sc]e
upl-1.0 7 universal universal\s+permissive\s+licen[sc]e
afl-3.0 7 academic academic\s+free\s+licen[sc]e
osl-3.0 7 open \bopen\s+software\s+licen[sc]e
ms-pl 7 microsoft microsoft\s+public\s+licen[sc]e
ms-rl 7 microsoft microsoft\s+reciprocal\s+licen[sc]e
nasa-1.3 7 nasa nasa\s+open\s+source\s+agreement
intel 7 intel \bintel\s+open\s+source\s+licen[sc]e
ibm-public 7 ibm \bibm\s+public\s+licen[sc]e
apple-2.0 7 apple apple\s+public\s+source\s+licen[sc]e
sun-public 7 sun \bsun\s+public\s+licen[sc]e
netscape 7 netscape netscape\s+public\s+licen[sc]e
qpl-1.0 7 q \bq\s+public\s+licen[sc]e
sleepycat 7 sleepycat \bsleepycat\s+licen[sc]e
vim 7 vim \bvim\s+licen[sc]e
beerware 7 beer \bbeer-?ware(\s+licen[sc]e)?
wtfpl 7 wtfpl \bwtfpl\b
wtfpl 7 what do\s+what\s+the\s+f\S+\s+you\s+want\s+to\s+public\s+licen[sc]e
jsmin 7 evil shall\s+be\s+used\s+for\s+good,\s+not\s+evil
ofl-1.1 8 sil sil\s+open\s+font\s+licen[sc]e
ofl-1.1 7 font \bopen\s+font\s+licen[sc]e
ufl-1.0 7 ubuntu ubuntu\s+font\s+licen[sc]e
lppl 7 latex latex\s+project\s+public\s+licen[sc]e
odbl-1.0 8 database open\s+(data\s+commons\s+open\s+)?database\s+licen[sc]e
odbl-1.0 7 odbl \bodbl\b
odc-by-1.0 8 commons open\s+data\s+commons\s+attribution\s+licen[sc]e
pddl-1.0 8 domain public\s+domain\s+dedication\s+and\s+licen[sc]e
cdla-permissive 7 community community\s+data\s+licen[sc]e\s+agreement.{0,5}permissive
cdla-sharing 7 community community\s+data\s+licen[sc]e\s+agreement.{0,5}sharing
ogl-uk-3.0 7 government open\s+government\s+licen[sc]e
etalab-2.0 7 ouverte licence\s+ouverte
cc0-1.0 8 cc0 \bcc0([\s-]1\.0)?\b
cc0-1.0 8 zero creative\s+commons\s+(cc\s*)?zero
cc0-1.0 8 creativecommons creativecommons\.org/publicdomain/zero
cc-by-nc-nd-4.0 8 cc \bcc[\s-]by-nc-nd\s+4\.0
cc-by-nc-sa-4.0 8 cc \bcc[\s-]by-nc-sa\s+4\.0
cc-by-nc-4.0 8 cc \bcc[\s-]by-nc\s+4\.0
cc-by-nd-4.0 8 cc \bcc[\s-]by-nd\s+4\.0
cc-by-sa-4.0 8 cc \bcc[\s-]by-sa\s+4\.0
cc-by-4.0 8 cc \bcc[\s-]by\s+4\.0
cc-by-nc-nd-3.0 8 cc \bcc[\s-]by-nc-nd\s+3\.0
cc-by-nc-sa-3.0 8 cc \bcc[\s-]by-nc-sa\s+3\.0
cc-by-nc-3.0 8 cc \bcc[\s-]by-nc\s+3\.0
cc-by-nd-3.0 8 cc \bcc[\s-]by-nd\s+3\.0
cc-by-sa-3.0 8 cc \bcc[\s-]by-sa\s+3\.0
cc-by-3.0 8 cc \bcc[\s-]by\s+3\.0
cc-by-nc-nd 7 cc \bcc[\s-]by-nc-nd\b
cc-by-nc-sa 7 cc \bcc[\s-]by-nc-sa\b
cc-by-nc 7 cc \bcc[\s-]by-nc\b
cc-by-nd 7 cc \bcc[\s-]by-nd\b
cc-by-sa 7 cc \bcc[\s-]by-sa\b
cc-by 6 cc \bcc[\s-]by\b
cc-by-nc-nd 8 attribution attribution[\s-]+non-?commercial[\s-]+no\s?deriv(ative)?s
cc-by-nc-sa 8 attribution attribution[\s-]+non-?commercial[\s-]+share\s?alike
cc-by-nc 7 commons creative\s+commons\s+attribution[\s-]+non-?commercial
cc-by-nd 7 commons creative\s+commons\s+attribution[\s-]+no\s?deriv(ative)?s
cc-by-sa 7 commons creative\s+commons\s+attribution[\s-]+share\s?alike
cc-by 6 commons creative\s+commons\s+attribution
cc-by-nc-nd 7 creativecommons creativecommons\.org/licenses/by-nc-nd
cc-by-nc-sa 7 creativecommons creativecommons\.org/licenses/by-nc-sa
cc-by-nc 6 creativecommons creativecommons\.org/licenses/by-nc\b
cc-by-nd 7 creativecommons creativecommons\.org/licenses/by-nd
cc-by-sa 7 creativecommons creativecommons\.org/licenses/by-sa
cc-by 5 creativecommons creativecommons\.org/licenses/by\b
creative-commons 4 commons creative\s+commons(\s+licen[sc]e)?
unlicense 7 unlicense \b(the\s+)?unlicense\b
unlicense 5 unencumbered free\s+and\s+unencumbered\s+software\s+released\s+into\s+the\s+public\s+domain
public-domain 5 domain (released|dedicated|placed)\s+(in)?to\s+the\s+public\s+domain
public-domain 4 domain \bin\s+the\s+public\s+domain
public-domain 3 domain \bpublic\s+domain\b
llama-community 8 llama \bllama\s+\d(\.\d)?\s+community\s+licen[sc]e
openrail 8 rail \b(creativeml\s+)?open\s?rail(-m|\+\+)?\b
gemma-terms 7 gemma \bgemma\s+terms\s+of\s+use
shareware 5 shareware \bshareware\b.{0,40}licen[sc]e
freeware 5 freeware \bfreeware\b.{0,40}licen[sc]e
commercial 5 commercial \bcommercial\s+licen[sc]e
non-commercial 4 commercial \bfor\s+(personal\s+and\s+)?non-?commercial\s+(use|purposes)\s+only
proprietary 5 proprietary proprietary\s+and\s+confidential
proprietary 5 proprietary \bproprietary\s+(software|licen[sc]e)
proprietary 5 unauthori unauthori[sz]ed\s+(copying|use|reproduction|distribution)\b.{0,60}prohibited
proprietary 4 reproduc no\s+part\s+of\s+this\s+\w+\s+may\s+be\s+reproduced
proprietary 4 permission may\s+not\s+be\s+(copied|reproduced|distributed)\s+without\s+(prior\s+)?(written\s+)?permission
reserved 3 reserved \ball\s+rights\s+reserved\b
reserved 3 reserved \bsome\s+rights\s+reserved\b
reserved 3 vorbehalten \balle\s+rechte\s+vorbehalten\b
reserved 3 droits \btous\s+droits\s+r[ée]serv[ée]s\b
reserved 3 derechos \btodos\s+los\s+derechos\s+reservados\b
copyright-notice 2 copyright \bcopyright\s+(\(c\)|©)?\s*\d{4}
copyright-notice 2 (c) \(c\)\s*(copyright\s+)?\d{4}
copyright-notice 2 © ©\s*\d{4}
see-license 2 license \bsee\s+(the\s+)?license(\.txt|\.md)?\s+(file|for)\b
no-warranty 2 warrant \bwithout\s+warrant(y|ies)\s+of\s+any\s+kind\b
"""

# Phrases that count wherever their words stand one after another, whatever stands between the words.
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: re.Pattern


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    label: str
    priority: int


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """The rules of ``RULES`` in order, compiled."""
    parts = (line.split(" ", 3) for line in RULES.strip().splitlines())
    return tuple(Rule(label, int(rank), keyword, re.compile(pattern, re.S)) for label, rank, keyword, pattern in parts)


def detect(text: str) -> list[Detection]:
    """Resolved detections in a lower-cased text, by position."""
    found = [Detection(m.start(), m.end(), rule.label, rule.priority)
             for rule in rules() if rule.keyword in text for m in rule.pattern.finditer(text)]
    found.sort(key=lambda d: (-d.priority, d.start - d.end, d.start))  # stable: ties keep the rules' order
    kept: list[Detection] = []
    # The widest intervals kept so far, by start; their ends rise too, so a search finds the only one that may hold the next.
    starts: list[int] = []
    ends: list[int] = []
    for d in found:
        at = bisect_right(starts, d.start)
        if at and ends[at - 1] >= d.end:
            continue
        kept.append(d)
        low, high = bisect_left(starts, d.start), bisect_right(ends, d.end)
        starts[low:high], ends[low:high] = [d.start], [d.end]
    return sorted(kept, key=lambda d: d.start)


def phrase_places(text: str) -> list[tuple[int, str]]:
    """Word position and label of every phrase of ``PHRASES`` in a lower-cased text."""
    if not any(all(word in text for word in phrase) for phrase in PHRASES):
        return []
    words = _WORD.findall(text)
    by_last = {phrase[-1]: phrase for phrase in PHRASES}
    out = []
    for i, word in enumerate(words):
        phrase = by_last.get(word)
        if phrase and i + 1 >= len(phrase) and tuple(words[i + 1 - len(phrase) : i + 1]) == phrase:
            out.append((i + 1 - len(phrase), PHRASES[phrase]))
    return sorted(out)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License findings of every row; null texts count as empty.

    ``n_words``; ``places`` (word position and label of each phrase); and
    ``detections`` (start, end, label and priority from the rules, in code
    points of the lower-cased text).
    """
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    hit = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("priority", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, hits = [], [], []
            for scalar in batch.column("text"):
                text = (scalar.as_py() or "").translate(_ASCII_LOWER)
                counts.append(sum(1 for _ in _WORD.finditer(text)))
                places.append([{"word": w, "label": label} for w, label in phrase_places(text)])
                hits.append([vars(d) for d in detect(text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(hits, pa.list_(hit))], ["doc_id", "n_words", "places", "detections"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, n_words long, places array<struct<word: long, label: string>>, "
              "detections array<struct<start: long, end: long, label: string, priority: int>>")
