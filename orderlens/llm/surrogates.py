"""Replace personal data and secrets by realistic surrogates.

Detected are e-mail and IP addresses, phone numbers, card and other account numbers (13 to
19 digits), social security numbers, IBANs, cloud access keys, assigned secrets such as
``password=...``, and names of persons after a title or with a known given name.

Each value gets a surrogate of its own kind and shape, drawn from a SHA-256 digest of a secret
key and the value: digits become digits, letters letters of the same case and script,
separators and country codes stay, a valid card number stays valid, a woman's name becomes a
woman's name. The same value gets the same surrogate in all documents, so references still
agree. Names are replaced word by word: ``Ms Jane Doe`` and ``Ms Doe`` keep a common surname.

All distinct values are checked for collisions: a surrogate that two values share, or that is
itself a value of the corpus, is drawn again, so different values stay different.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import stage
from orderlens.sources.tables import read_table

# Titles and given names that reveal a person's gender, and names to draw from, by script
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
}
GIVEN_NAMES = {
    "latin": {
        "f": [
            "Alice", "Amanda", "Anna", "Barbara", "Camille", "Carmen", "Catherine", "Charlotte", "Claudia", "Deborah", "Elena", "Elizabeth", "Emily", "Emma", "Hannah", "Heike", "Helen",
            "Ingrid", "Isabel", "Jane", "Jennifer", "Jessica", "Julia", "Karen", "Laura", "Linda", "Lisa", "Lucía", "Margaret", "Maria", "María", "Mary", "Michelle", "Monika", "Nancy",
            "Patricia", "Sabine", "Sandra", "Sarah", "Sophie", "Stephanie", "Susan", "Ursula", "Valérie",
        ],
        "m": [
            "Alejandro", "Andreas", "Andrew", "Anthony", "Antoine", "Brian", "Carlos", "Charles", "Christopher", "Daniel", "David", "Edward", "François", "George", "Hans", "James", "Javier",
            "John", "Joseph", "José", "Juan", "Jürgen", "Kevin", "Klaus", "Louis", "Manuel", "Martin", "Matthew", "Michael", "Nicolas", "Paul", "Peter", "Pierre", "Richard", "Robert",
            "Ronald", "Stefan", "Steven", "Thomas", "Timothy", "William", "Wolfgang",
        ],
    },
    "cyrillic": {
        "f": ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
        "m": ["Алексей", "Андрей", "Дмитрий", "Иван", "Николай", "Павел", "Сергей", "Юрий"],
    },
}
SURNAME_PARTS = {
    "latin": (["Bal", "Cor", "Den", "Fal", "Gar", "Hol", "Jas", "Kel", "Lor", "Mar", "Nor", "Pel", "Ros", "Sal", "Tor", "Val"], ["ba", "de", "ga", "ki", "la", "mo", "ne", "ra", "so", "ti"], ["ck", "ler", "lin", "man", "nard", "ner", "ric", "son", "ton", "well"]),
    "cyrillic": (["Бел", "Вол", "Гор", "Дол", "Зим", "Кол", "Лес", "Мор", "Пол", "Сав", "Тар", "Чер"], ["ба", "го", "ди", "ка", "ле", "ма", "ни", "ро"], ["енко", "ин", "ич", "ко", "ук", "юк"]),
}

_WORD = r"[\p{L}\p{N}._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLES = "|".join(TITLES["f"] + TITLES["m"])
_given = lambda g: GIVEN_NAMES["latin"][g] + GIVEN_NAMES["cyrillic"][g]
_KNOWN = {g: "|".join(_given(g) + [name.upper() for name in _given(g)]) for g in "fm"}
_NAME = r"(?:\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?|\p{Lu}{2,30}+(?!\p{L}))"
_SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
_PASSWORD = r"(?i:password|passwd|pwd)\s{0,3}=\s{0,3}[\"']?"  # what follows needs no digit

# National phone numbers of 9 to 11 digits, by their usual groups
_either = lambda form, separators: "|".join(form.replace("_", s) for s in separators)
_NATIONAL = "|".join([
    _either(r"(?:1_)?[2-9]\d{2}_\d{3}_\d{4}", [" ", "-", r"\."]),  # 555-123-4567
    _either(r"0\d(?:_\d{2}){4}", [" ", "-", r"\.", "/"]),  # 06 12 34 56 78
    r"(?=0(?:[ /-]?\d){8,10}(?!\d))0\d{1,4}[ /-]\d{5,8}",  # 030 1234567
    r"(?!\d\d[ /-]\d\d[ /-](?:19|20)\d\d(?!\d))(?=0(?:[ /-]?\d){8,10}(?!\d))0\d{1,4}[ /-]\d{2,4}(?:[ -]\d{2,4}){1,3}",  # 0171 234 5678, but no date and hour
    _either(r"[6-9]\d{2}(?:(?:_\d{3}){2}|(?:_\d{2}){3})|9\d_\d{3}_\d{2}_\d{2}", [" ", "-"]),  # 612 34 56 78
    r"8[ -]\d{3}[ -]\d{3}[ -]\d{2}[ -]\d{2}",  # 8 912 345-67-89
])
_LONGER = r"\d(?:[ -]?\d){12,18}(?![ -]?\d)"  # a card or account number

PATTERNS = {
    "secret": rf"{_SECRET}(?=[^\s\"']*\d)[^\s\"']{{6,}}|{_PASSWORD}[^\s\"'()]{{4,}}",
    "ipv6": r"(?<![\p{L}\p{N}:])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    # a host name has 127 labels at most; the bound also keeps the search off the stack
    "email": rf"(?<!{_WORD}){_WORD}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++){{0,126}}\.\p{{L}}{{2,}}",
    "key": r"(?<![A-Z0-9])AKIA[0-9A-Z]{16}(?![A-Z0-9])",
    "iban": r"(?<![A-Z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+])(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|\+\d{1,3}[ .-]\d(?:[ .-]\d{2,4}){2,4}(?!\d)"
    rf"|(?<![\p{{L}}\d+])(?<!\d[./-])(?!{_LONGER})(?:{_NATIONAL})(?![./-]?\d)",
    "number": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\p{{L}})(?:(?:{_TITLES})\.? {_NAME}(?: {_NAME})?|(?:{_KNOWN['f']}|{_KNOWN['m']}) {_NAME})(?!\p{{L}})",
}
_any_of = lambda *kinds: "|".join(f"(?:{PATTERNS[k]})" for k in kinds)
# What starts with a letter is only tried where a word starts, names only at capitals
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{_any_of('ipv6', 'email', 'secret')}|(?=\p{{Lu}})(?:{_any_of('key', 'iban', 'name')}))|(?=[\d+(])(?:{_any_of('ip', 'phone', 'number')})"
# Every match has one of these: a digit, an @, the start of a cloud key, a password, or a title or given name before a capital
_HINT = rf"[0-9@]|AKIA|{_PASSWORD}|(?=\p{{Lu}})(?:(?:{_TITLES})\.?|{_KNOWN['f']}|{_KNOWN['m']}) \p{{Lu}}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pick(digest: Column, at: Column | int, choices: Column | list[str]) -> Column:
    """One of the choices (a list, or the characters of a text), drawn by the digest for position ``at``."""
    draw = F.xxhash64(digest, F.lit(at) if isinstance(at, int) else at)
    if isinstance(choices, list):
        return F.get(F.array(*map(F.lit, choices)), F.pmod(draw, F.lit(len(choices))).cast("int"))
    return F.substring(choices, (F.pmod(draw, F.length(choices)) + 1).cast("int"), F.lit(1))


def _same_shape(value: Column, digest: Column, hexadecimal: Column) -> Column:
    """Each letter and digit drawn anew within its class; all other characters stay."""

    def one(c: Column, at: Column) -> Column:
        classes = [
            (r"[0-9]", F.lit("0123456789")),
            (r"[a-z]", F.when(hexadecimal, "abcdef").otherwise("abcdefghijklmnopqrstuvwxyz")),
            (r"[A-Z]", F.when(hexadecimal, "ABCDEF").otherwise("ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            (r"[а-яё]", F.lit("абвгдежзиклмнопрстуфхцчшэюя")),
            (r"[А-ЯЁ]", F.lit("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")),
            (r"\p{Lu}", F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            (r"\p{L}", F.lit("abcdefghijklmnopqrstuvwxyz")),
        ]
        out = c
        for pattern, choices in reversed(classes):
            out = F.when(c.rlike(pattern), _pick(digest, at, choices)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a text of digits, modulo 10."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: _let(c.cast("int") * (i % 2 + 1), lambda d: F.when(d > 9, d - 9).otherwise(d)),
    )
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10


def _number(value: Column, digest: Column) -> Column:
    """Digits drawn anew but for the last, which keeps the number's Luhn sum."""
    fresh = F.substring(_same_shape(value, digest, F.lit(False)), F.lit(1), F.length(value) - 1)
    plain = lambda text: F.regexp_replace(text, r"\D", "")
    return _let(fresh, lambda f: F.concat(f, F.pmod(_luhn(plain(value)) - _luhn(plain(F.concat(f, F.lit("0")))), F.lit(10)).cast("string")))


def _name(kind: Column, value: Column, digest: Column, attempt: Column) -> Column:
    """A given name of the same gender or a surname, in the same script; longer after a collision."""
    more = F.sequence(F.lit(1), attempt + 1)

    def drawn(script: str) -> Column:
        given = lambda g: F.array_join(F.transform(more, lambda i: _pick(digest, i, GIVEN_NAMES[script][g])), "-")
        first, middle, last = SURNAME_PARTS[script]
        surname = F.concat(_pick(digest, 0, first), F.array_join(F.transform(more, lambda i: _pick(digest, i, middle)), ""), _pick(digest, -1, last))
        return F.when(kind == "given_f", given("f")).when(kind == "given_m", given("m")).otherwise(surname)

    return F.when(value.rlike(r"[\p{IsCyrillic}]"), drawn("cyrillic")).otherwise(drawn("latin"))


def surrogate(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """The surrogate of a value; a further ``attempt`` draws another one."""

    def drawn(digest: Column) -> Column:
        octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(F.xxhash64(digest, i), F.lit(254)) + 1).cast("string")), ".")
        kept = F.regexp_extract(value, r"^(AKIA|\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d\d[ A-Z0-9]{12}))", 1)  # issuer and country codes
        kept = F.when((kind == "phone") & value.startswith("0"), "0").otherwise(kept)  # trunk prefix
        ending = F.when(kind == "email", F.regexp_extract(value, r"\.\p{L}+$", 0)).otherwise("")
        middle = F.substring(value, F.length(kept) + 1, F.length(value) - F.length(kept) - F.length(ending))
        shaped = F.concat(kept, _same_shape(middle, digest, value.rlike(r"^(?:[0-9a-f:]+|[0-9A-F:]+)$")), ending)
        return (
            F.when(kind == "ip", octets)
            .when(kind == "number", _number(value, digest))
            .when(kind.isin("given_f", "given_m", "surname"), _name(kind, value, digest, attempt))
            .otherwise(shaped)
        )

    named = F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string"))
    # a name in capitals gets the capitals of the surrogate that it has otherwise
    capitals = kind.isin("given_f", "given_m", "surname") & value.rlike(r"^\p{Lu}{2,}$")
    usual = F.concat_ws("|", F.lit(key), kind, F.initcap(F.lower(value)), attempt.cast("string"))
    return F.when(capitals, F.upper(_let(F.sha2(usual, 256), drawn))).otherwise(_let(F.sha2(named, 256), drawn))


def _kind(match: Column) -> Column:
    kind = F.lit("name")
    for name in ("phone", "number", "ip", "ipv6", "iban", "key", "email", "secret"):
        kind = F.when(match.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _parts(match: Column) -> Column:
    """A match as (kind, value) parts in order; parts of kind NULL stay as they are."""
    part = lambda kind, value: F.struct(kind.cast("string").alias("kind"), value.alias("value"))
    title = F.regexp_extract(match, rf"^(?:(?:{_TITLES})\.? )?", 0)
    words = F.split(F.substring(match, F.length(title) + 1, F.length(match)), " ")
    female = match.rlike(rf"(?:^| )(?:{_KNOWN['f']})(?: |$)") | (title.rlike(rf"^(?:{'|'.join(TITLES['f'])})\b") & ~match.rlike(rf"(?:^| )(?:{_KNOWN['m']}) "))
    given = F.when(female, "given_f").otherwise("given_m")
    name = F.when(F.size(words) == 2, F.array(part(F.lit(None), title), part(given, words[0]), part(F.lit(None), F.lit(" ")), part(F.lit("surname"), words[1]))).otherwise(
        F.array(part(F.lit(None), title), part(F.lit("surname"), words[0]))
    )
    assigned = F.regexp_extract(match, f"^{_SECRET}", 0)
    secret = F.array(part(F.lit(None), assigned), part(F.lit("secret"), F.substring(match, F.length(assigned) + 1, F.length(match))))
    return _let(_kind(match), lambda kind: F.when(kind == "name", name).when(kind == "secret", secret).otherwise(F.array(part(kind, match))))


def _found(text: Column) -> Column:
    return F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))


def _redrawn(values: DataFrame, key: str) -> DataFrame | None:
    """Values whose first surrogate collides, with the attempt that gives each one of its own."""
    drawn = lambda rows: stage(rows.withColumn("surrogate", surrogate(key, F.col("kind"), F.col("value"), F.col("attempt"))), "surrogates")
    rows = drawn(values.withColumn("attempt", F.lit(0)))
    while True:
        shared = rows.groupBy("surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n")).filter("n > 1").select("surrogate", "first")
        taken = rows.join(values.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi")
        again = rows.join(shared, "surrogate").filter("value <> first").select("kind", "value").union(taken.select("kind", "value")).distinct()
        again = stage(again, "collisions")
        if again.isEmpty():
            moved = rows.filter("attempt > 0").select("kind", "value", "attempt")
            return None if moved.isEmpty() else moved
        marked = rows.join(again.withColumn("again", F.lit(1)), ["kind", "value"], "left")
        rows = drawn(marked.select("kind", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; all columns and rows stay.

    Needs ``doc_id`` and ``text``. Texts without a detected value, empty and NULL texts are
    returned unchanged.
    """
    parts = F.flatten(F.transform(_found(F.col("text")), _parts))
    values = documents.select(F.explode(parts).alias("part")).select("part.kind", "part.value").filter("kind is not null").distinct()
    redrawn = _redrawn(stage(values, "private-values"), key)
    if redrawn is None:
        rows, attempt = documents, lambda part: F.lit(0)
    else:
        own = documents.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.kind", "part.value").distinct()
        named = own.join(redrawn, ["kind", "value"]).groupBy("doc_id").agg(
            F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "value"), "attempt"))).alias("__attempts")
        )
        rows = documents.join(named, "doc_id", "left")
        attempt = lambda part: F.coalesce(F.get(F.array(F.try_element_at("__attempts", F.concat_ws("|", part.kind, part.value))), F.lit(0)), F.lit(0))

    replaced = lambda match: F.array_join(
        F.transform(_parts(match), lambda part: F.when(part.kind.isNull(), part.value).otherwise(surrogate(key, part.kind, part.value, attempt(part)))), ""
    )
    between = F.split(F.col("text"), ANY, -1)
    woven = F.array_join(F.zip_with(between, F.transform(F.col("__found"), replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(F.size("__found") > 0, woven).otherwise(F.col("text"))
    return rows.withColumn("__found", _found(F.col("text"))).withColumn("text", text).select(*documents.columns)


def documents_without_private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every row of ``documents`` with surrogates in place of private data.

    Pass a secret ``key`` of your own to get the same surrogates in every run; else it is drawn at random.
    """
    return with_surrogates(read_table(spark, folder, "documents"), key or secrets.token_hex(32)).select("doc_id", "text")
