"""Replace personal data by surrogates that keep its type and format.

Mentions are found by pattern and reduced to an entity: a kind and a canonical
form.  The given and family names of a person are entities of their own, so
that full names, initials and single names agree.  A title or a common given name
announces a name; its parts are then found in the rest of the document too.  Each
distinct entity of the corpus gets one surrogate, drawn from a keyed hash, so that all mentions of it stay linked (also when written differently)
and nobody without the key can tell what was there.  Digits stay digits and
keep their separators, card numbers and IBANs keep valid check digits, names keep
gender and script.  Draws that equal another surrogate or a real entity of the
corpus are repeated until all are distinct.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.llm import arrays
from toxtally.llm.tables import keeps_columns, saved

# Titles that announce a name, with the gender they tell.
TITLES = {
    "Mr": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Господин": "m", "Κύριος": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f", "Госпожа": "f", "Κυρία": "f",
    "Dr": "any", "Doctor": "any", "Prof": "any", "Professor": "any",
}
# Words after a title that are no names.
ROLES = frozenset("Office Speaker President Chairman Chairwoman Chair Justice Secretary Minister Ambassador Mayor Judge".split())
# Common given names, which announce a full name without a title.
COMMON_GIVEN = {
    "m": "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony "
    "Steven Andrew Kevin Brian George Edward Peter Hans Jürgen Klaus Wolfgang Stefan José Carlos Javier Miguel "
    "Pierre Jacques François Иван Сергей Дмитрий Алексей Γιώργος Νίκος",
    "f": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Ashley "
    "Emily Michelle Laura Anna Julia Ursula Monika Sabine Petra María Carmen Lucía Marie Isabelle Nathalie Sophie "
    "Анна Елена Ольга Наталья Μαρία Ελένη",
}
# Given names by script and gender; family names are built from syllables.
GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Marco Nils Oscar Paul Robin Simon".split(),
    ("latin", "f"): "Alma Bella Clara Diana Emma Flora Greta Helena Iris Julia Laura Maria Nora Olga Rosa Sofia".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел".split(),
    ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Зоя Ирина Лариса Мария Нина Ольга Тамара".split(),
    ("han", "m"): "伟 强 磊 军 勇 杰 涛 明 超 刚 平 辉".split(),
    ("han", "f"): "芳 娜 敏 静 丽 艳 娟 霞 秀英 桂英 玉兰 婷".split(),
    ("greek", "m"): "Αλέξης Γιάννης Δημήτρης Κώστας Μάριος Νίκος Πέτρος Στέλιος".split(),
    ("greek", "f"): "Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
}
SYLLABLES = {
    "latin": "bar den fel gor han jen kal lin mor nes pol ran sel tor vin wes".split(),
    "cyrillic": "бар вел гор дон жар кал лин мор нев пол рин сел тар фед".split(),
    "han": "王 李 张 刘 陈 杨 赵 黄 周 吴 徐 孙 胡 朱 高 林".split(),
    "greek": "βαρ γελ δον καλ λιν μορ νικ παλ ριν σελ ταρ φιλ".split(),
}
FAMILY_ENDINGS = {("latin", "any"): "", ("cyrillic", "m"): "ов", ("cyrillic", "f"): "ова", ("greek", "m"): "ης", ("greek", "f"): "η"}

# Starts of well-known key formats, which tell the service and stay, each with what follows it.
KEY_FORMATS = {
    r"(?:AKIA|ASIA|AIDA|AROA|AGPA|ANPA|ANVA|ABIA|ACCA)": r"[A-Z0-9]{16}",
    r"gh[opusr]_": r"[A-Za-z0-9]{16,}",
    r"github_pat_": r"\w{16,}",
    r"glpat-": r"[\w-]{16,}",
    r"(?:sk|pk|rk)_(?:live|test)_": r"[A-Za-z0-9]{10,}",
    r"whsec_": r"[A-Za-z0-9]{16,}",
    r"sk-": r"(?=[A-Za-z_-]*\d)[\w-]{20,}",
    r"xox[abeoprs]-": r"[A-Za-z0-9-]{10,}",
    r"AIza": r"[\w-]{35}",
    r"hf_": r"[A-Za-z0-9]{16,}",
    r"npm_": r"[A-Za-z0-9]{16,}",
    r"SG\.": r"[\w-]{16,}\.[\w-]{16,}",
    r"eyJ": r"[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}",
}
# Letters that may start a name: all but the small ones.
_CAPITAL = "[^\\W\\d_" + "".join(c for c in map(chr, range(0x2000)) if c.islower()) + "]"
_WORD = rf"{_CAPITAL}(?:[^\W\d_]|-(?={_CAPITAL})|['’](?={_CAPITAL}[^\W\d_]))+"
_INITIALS = rf"(?:{_CAPITAL}\. ?|{_CAPITAL} (?={_CAPITAL}))*"
_PARTICLES = "(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|zu|bin|ibn|al|el|ter|af|av) )*"
_NAME = rf"{_INITIALS}{_PARTICLES}{_WORD}(?: {_INITIALS}{_PARTICLES}{_WORD}){{0,4}}"
_NAME_PART = re.compile(rf"(?<![^\W_])(?:{_WORD}|{_CAPITAL}(?![^\W_]))")
ALPHABETS = {"latin": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "han": "王李张刘陈杨赵黄周吴徐孙", "greek": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"}

_KEY_START = re.compile("|".join(KEY_FORMATS))

_GENDER = {name: gender for gender, names in COMMON_GIVEN.items() for name in names.split()}
_WORTH = re.compile("|".join(["[0-9@]", *TITLES, *KEY_FORMATS]))
_MENTION = re.compile(
    r"(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)+)"
    rf"|(?P<secret>(?<!\w)(?=[\w.-]{{15}})(?:{'|'.join(start + rest for start, rest in KEY_FORMATS.items())}"
    # Other long strings: a digit after letters only, or in a part that is too long for a word of a variable's name.
    r"|(?=[A-Za-z0-9_]{24})(?=[A-Za-z]*\d|\w*?_(?=[A-Za-z]*\d)[A-Za-z0-9]{16})[A-Za-z0-9_]{24,})(?!\w))"
    # Numbers and accounts start with one of these, which rules most letters out at once.
    r"|(?=[\dA-Z(+])(?:(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<number>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])))"
    rf"|(?:(?<!\w)(?P<title>{'|'.join(TITLES)})\.? (?P<name>{_NAME}))"
)
_DIGIT_KINDS = ("phone", "card", "number")
# Some part of every mention, without look-arounds: RE2 finds the few texts to search with the patterns above.
# Its \d knows ASCII digits only.
_HINT = "|".join(
    [
        "@",
        *KEY_FORMATS,
        r"[A-Za-z0-9_]{24}",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}",
        r"\d\.\d{1,3}\.\d",
        r"\(\d{2,4}\)[ .-]?\d{3}",
        r"\+\d[ .-]?\d",
        r"\d{3}[.-]\d{2,3}[.-]\d{4}",
        r"\d(?:[ -]?\d){12}",
        rf"(?:{'|'.join(TITLES)})\.? ",
        rf"(?:{'|'.join(_GENDER)}) ",
    ]
).replace(r"\d", r"\p{Nd}")


def _script(text: str) -> str:
    if re.search("[\u4e00-\u9fff]", text):
        return "han"
    return "cyrillic" if re.search("[а-яА-Я]", text) else "greek" if re.search("[α-ωΑ-Ω]", text) else "latin"


def _canonical(part: str) -> str:
    return part.title().replace("’", "'")


def _parts(name: str, gender: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, canonical form) of the initials and names in a full name; the last one is the family's."""
    found, script = list(_NAME_PART.finditer(name)), _script(name)
    kinds = [f"given-{gender}-{script}"] * (len(found) - 1) + [f"family-{'any' if script == 'latin' else gender}-{script}"]
    return [
        (*m.span(), kind if len(m[0]) > 1 else f"initial-{gender}-{script}", _canonical(m[0])) for m, kind in zip(found, kinds)
    ]


def _names(text: str, titled: list[tuple[int, str, str]]) -> Iterator[tuple[int, int, str, str, int]]:
    """Parts of the names announced by a title, given as (start, name, gender), and of their other mentions."""
    full = [(start, _parts(name, gender)) for start, name, gender in titled]
    kinds, taken = {}, set()
    for _, parts in sorted(full, key=lambda x: -len(x[1])):  # a single name may be the given name of a full one
        for _, _, kind, part in parts:
            kinds.setdefault(part, kind)
    given = {}  # by initial and family name
    for _, parts in full:
        for _, _, kind, part in parts:
            if kind.startswith("given"):
                given.setdefault((part[0], parts[-1][3]), (kind, part))
    for start, parts in full:
        for lo, hi, kind, part in parts:
            if kind.startswith("initial"):
                kind, part = given.get((part, parts[-1][3]), (kind, part))
            elif len(parts) == 1:
                kind = kinds[part]
            taken.add(start + lo)
            yield start + lo, start + hi, kind, part, start
    families = {parts[-1][3] for _, parts in full}
    common = {w for w in re.findall(r"[^\W\d_]+", text) if w.islower()}
    words = list(_NAME_PART.finditer(text))
    mention, following = -1, None  # from the last word to the first, as the family name tells what stands before it
    for i in range(len(words) - 1, -1, -1):
        m, part = words[i], _canonical(words[i][0])
        near = following is not None and re.fullmatch(rf"\.? ?{_PARTICLES}", text[m.end() : following[0]])
        if m.start() in taken:
            following = None
            continue
        if len(part) == 1:
            known = near and (given.get((part, following[1])) or (f"initial-{kinds[following[1]].split('-', 1)[1]}", part))
        else:  # a given name that is also a common word counts only before a family name
            known = part in kinds and (part in families or near or part.lower() not in common) and (kinds[part], part)
        if not known:
            following = None
            continue
        mention = mention if near else m.end()
        family = following[1] if near else part
        following = (m.start(), family)
        yield *m.span(), *known, -mention


def _untitled(text: str, given: list[str]) -> Iterator[tuple[int, str, str]]:
    """(start, name, gender) of full names that begin with one of the given names."""
    first = "|".join(given)
    for m in re.finditer(rf"(?<!\w)({first})(?: (?:{_CAPITAL}\.|{first})(?= ))* {_PARTICLES}{_WORD}", text):
        yield m.start(), m[0], _GENDER[m[1]]


def mentions(text: str) -> Iterator[tuple[int, int, str, str, int]]:
    """(start, end, kind, canonical form, mention) of each piece of personal data, in order.

    The parts of a full name have the same number ``mention``.
    """
    given = _GENDER.keys() & set(text.split())
    if not given and not _WORTH.search(text):
        return
    found, titled = [], []
    for m in _MENTION.finditer(text):
        kind = m.lastgroup
        start, end = m.span(kind)
        entity = m[kind]
        if kind == "name":
            if entity.split()[0] not in ROLES:
                titled.append((start, entity, TITLES[m["title"]]))
            continue
        if kind in _DIGIT_KINDS:
            entity = re.sub(r"\D", "", entity)
        elif kind in ("email", "iban"):
            entity = entity.replace(" ", "").lower() if kind == "email" else entity.replace(" ", "")
        found.append((start, end, kind, entity, start))
    if given:
        spans = [(start, start + len(name)) for start, name, _ in titled]
        titled += [m for m in _untitled(text, sorted(given)) if not any(lo <= m[0] < hi for lo, hi in spans)]
    if titled:
        found += _names(text, titled)
    at = 0
    for item in sorted(found, key=lambda x: (x[0], -x[1])):
        if item[0] >= at:  # a name inside an address goes with it
            at = item[1]
            yield item


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_digits(iban: str) -> str:
    """The two check digits that make an IBAN valid."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in iban[4:] + iban[:2]) + '00') % 97:02d}"


def draw(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """A surrogate in canonical form; other attempts give others."""
    seed = f"{kind}\0{entity}\0{attempt}".encode()
    pool = int.from_bytes(b"".join(hmac.digest(key, seed + bytes([i]), "sha256") for i in range(1 + len(entity) // 24)))

    def pick(options):
        nonlocal pool
        pool, at = divmod(pool, len(options))
        return options[at]

    if kind.startswith("given"):
        _, gender, script = kind.split("-")
        names = GIVEN[script, gender] if gender != "any" else GIVEN[script, "m"] + GIVEN[script, "f"]
        return "-".join(pick(names) for _ in range(1 + attempt))
    if kind.startswith("family"):
        _, gender, script = kind.split("-")
        return "".join(pick(SYLLABLES[script]) for _ in range(2 + attempt)).capitalize() + FAMILY_ENDINGS.get((script, gender), "")
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if kind == "email":
        local = "".join(pick(SYLLABLES["latin"]) for _ in range(3))
        return f"{local}.{pick(range(10, 10000))}@mail{pick(range(10))}.example.org"
    keep = {"phone": max(len(entity) - 10, 0), "iban": 2}.get(kind, 0)  # country code
    if kind == "secret" and (start := _KEY_START.match(entity)):
        keep = start.end()
    out = list(entity[:keep])
    for c in entity[keep:]:
        hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]+", entity)
        letters = "0123456789abcdef" if hexadecimal else "0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz"
        new = pick(letters)
        out.append(c if c in "_-." else new.upper() if c.isupper() else new)
    if kind == "card" and entity[-1] == _check_digit(entity[:-1]):
        out[-1] = _check_digit("".join(out[:-1]))
    if kind == "iban" and entity[2:4] == _iban_digits(entity):
        out[2:4] = _iban_digits("".join(out))
    return "".join(out)


def _other_initial(key: bytes, kind: str, initial: str) -> str:
    """Another letter for each initial, no letter for two of them."""
    letters = sorted(ALPHABETS[kind.split("-")[2]], key=lambda c: hmac.digest(key, f"initial\0{c}".encode(), "sha256"))
    return letters[(letters.index(initial) + 1) % len(letters)] if initial in letters else letters[0]


def _rendered(kind: str, surface: str, surrogate: str) -> str:
    """The surrogate written the way the mention was."""
    if kind in _DIGIT_KINDS or kind == "iban":
        letters = iter(surrogate)
        return "".join(next(letters) if c.isalnum() else c for c in surface)
    if kind.startswith("given") and len(surface) == 1:
        return surrogate[0]
    return surrogate.upper() if surface.isupper() and kind != "ip" else surrogate


def _assign(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, surrogate) with distinct surrogates, none of them an entity itself."""
    spark = entities.sparkSession
    schema = "kind string, entity string, attempt int, surrogate string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            drawn = pa.array([draw(key, *row) for row in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, drawn], ["kind", "entity", "attempt", "surrogate"])

    real = entities.select("kind", F.col("entity").alias("surrogate"))
    assigned = spark.createDataFrame([], "kind string, entity string, surrogate string")
    waiting = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = saved(waiting.mapInArrow(read, schema), "surrogates")
        fresh = (
            drawn.groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
            .join(real, ["kind", "surrogate"], "left_anti")
            .join(assigned, ["kind", "surrogate"], "left_anti")
        )
        assigned = saved(assigned.unionByName(fresh), "surrogates")
        left = drawn.join(assigned, ["kind", "entity"], "left_anti")
        waiting = saved(left.select("kind", "entity", (F.col("attempt") + 1).alias("attempt")), "surrogates")
        if waiting.isEmpty():
            return assigned


@keeps_columns("text")
def replace_personal_data(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace personal data in the text of every document and add ``n_replaced``.

    Texts without any are returned as they are, null ones too.  Every row is
    returned, repeated rows alike; a column named ``n_replaced`` is replaced.
    Only documents with personal data are shuffled.
    """
    kept = [c for c in documents.columns if c not in ("n_replaced", "row_key", "entities", "surrogates")]
    types = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("entity", pa.string())]))
        for batch in arrays.slices(batches, text):
            hints = pc.match_substring_regex(batch.column(text), _HINT)
            found = [
                [{"kind": k, "entity": e} for k, e in sorted({m[2:4] for m in mentions(t.as_py())})] if hint else []
                for t, hint in zip(batch.column(text), hints.to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "entities"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text):
            out, counts = [], []
            for t, known in zip(batch.column(text).to_pylist(), batch.column("surrogates").to_pylist()):
                new = {(s["kind"], s["entity"]): s["surrogate"] for s in known}
                parts, at, whole = [], 0, set()
                for start, end, kind, entity, mention in mentions(t):
                    initial = kind.startswith("initial")
                    surrogate = _other_initial(key, kind, entity) if initial else new[kind, entity]
                    parts += [t[at:start], _rendered(kind, t[start:end], surrogate)]
                    at = end
                    whole.add(mention)
                out.append("".join([*parts, t[at:]]))
                counts.append(len(whole))
            columns = [pa.array(out, pa.string()) if c == text else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*kept, "n_replaced"])

    found = documents.select(*kept).mapInArrow(find, f"{types}entities array<struct<kind:string,entity:string>>")
    private = saved(
        found.where(F.size("entities") > 0).withColumn("row_key", F.monotonically_increasing_id()), "personal-data"
    )
    named = private.select("row_key", F.explode("entities").alias("e")).select("row_key", "e.*")
    drawn = named.where(~F.col("kind").startswith("initial"))  # an initial gets another letter without a draw
    assigned = _assign(saved(drawn.select("kind", "entity").distinct(), "entities"), key)
    per_row = named.join(assigned, ["kind", "entity"]).groupBy("row_key").agg(
        F.collect_list(F.struct("kind", "entity", "surrogate")).alias("surrogates")
    )
    changed = private.join(per_row, "row_key").select(*kept, "surrogates").mapInArrow(replace, f"{types}n_replaced bigint")
    same = found.where(F.size("entities") == 0).select(*kept, F.lit(0).cast("bigint").alias("n_replaced"))
    return same.unionByName(changed)
