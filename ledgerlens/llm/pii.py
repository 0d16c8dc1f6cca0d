"""Surrogates for personal data.

Detected entities are replaced by made-up ones of the same type and format. The
replacement depends on a secret key and on the entity alone, however it is
written, so one number or address has the same surrogate in every document.
Surrogates are checked over the whole corpus: none equals a real entity, and no
two entities share one.

People are found by a title or an introduction. Their first and family names
are entities of their own and are then replaced wherever the document has them,
so "Mr. John Smith", "Mr. Smith" and "Smith" stay one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import parts
from ledgerlens.llm.storage import staged

# Types in the order in which they are tried, with what they look like.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9-]*[A-Za-z0-9])+",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![0-9A-Za-z.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9A-Za-z]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:([ -]?)[0-9]{4})(?:\1[0-9]{4})\1[0-9]{1,7}(?![0-9A-Za-z])",
    "national_id": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}|\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9A-Za-z])",
}
# Country codes of phone numbers have one, two or three digits.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Titles that go before a person's name, by gender, and first names to put there.
# Latin and Cyrillic names stay in their script.
TITLES = {
    ("latin", "female"): "Mrs. Mrs Ms. Ms Miss Frau Mme Madame Mlle Señora Sra.".split(),
    ("latin", "male"): "Mr. Mr Herr Herrn Monsieur Señor Sr.".split(),
    ("cyrillic", "female"): "г-жа госпожа".split(),
    ("cyrillic", "male"): "г-н господин".split(),
}
FIRST_NAMES = {
    ("latin", "female"): "Ada Bella Clara Dora Elsa Flora Greta Hanna Ida Julia Klara Lena Mara Nina Olga Paula Rosa Sara Tina Vera".split(),
    ("latin", "unknown"): "Alex Andrea Charlie Chris Dominique Jamie Kim Lou Luca Maxime Nicola Robin Sam Sascha Sidney Toni".split(),
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Gustav Hugo Ivan Jonas Karl Leo Max Nils Oscar Paul Ralf Simon Tom Viktor".split(),
    ("cyrillic", "female"): "Анна Вера Галина Дарья Елена Жанна Зоя Инна Лидия Мария".split(),
    ("cyrillic", "unknown"): "Валя Женя Паша Саша Слава Шура".split(),
    ("cyrillic", "male"): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим".split(),
}
# Syllables from which family names are built; their number of combinations has no end.
SYLLABLES = {
    "latin": "bar den fel gor hal jen kor lin mar nor pel rin sol tam ven wes".split(),
    "cyrillic": "бар вен гор дел жар зим кор лан мир нор пел рин сол там вер шен".split(),
}
# Words with which people give their name.
INTRODUCTIONS = ["My name is", "my name is", "Mein Name ist", "mein Name ist", "Je m'appelle", "je m'appelle",
                 "Me llamo", "me llamo", "Меня зовут", "меня зовут"]
NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{Lu}))+"
_LEADS = [*(title for titles in TITLES.values() for title in titles), *INTRODUCTIONS]
# Most places of a text are dismissed by their character alone, and the costly
# search for e-mail addresses is left out for texts without an at sign.
PERSON = (rf"(?=[{''.join(sorted({lead[0] for lead in _LEADS}))}])(?<!\p{{L}})"
          rf"({'|'.join(lead.replace('.', '[.]') for lead in _LEADS)}) ({NAME})(?: ({NAME}))?")
_DIGITS = "|".join(f"(?:{PATTERNS[name]})" for name in ("ip", "card", "national_id", "phone"))
WITHOUT_EMAIL = f"(?=[0-9+(])(?:{_DIGITS})|{PATTERNS['iban']}"
CODE = f"{PATTERNS['email']}|{WITHOUT_EMAIL}"
TYPES = [*PATTERNS, "person"]
# Types whose surrogates are put into the separators of each mention.
SPACED = ["iban", "card", "national_id", "phone"]


def code_type(code: Column) -> Column:
    """Which of ``PATTERNS`` a matched code is."""
    *others, last = PATTERNS
    found = F.lit(last)
    for name in reversed(others):
        found = F.when(code.rlike(f"^(?:{PATTERNS[name]})$"), F.lit(name)).otherwise(found)
    return found


def entity_key(code: Column) -> Column:
    """Type and code, without separators and in one case: the same for all ways to write it."""
    kind = code_type(code)
    plain = F.when(kind == "email", F.lower(code)).when(kind.isin(SPACED), F.regexp_replace(code, "[^0-9A-Za-z+]", "")).otherwise(code)
    return F.concat(kind, F.lit(":"), plain)


def people(text: Column) -> Column:
    """Names found by a title or an introduction: ``name``, ``first`` (is it a first name) and ``gender`` (of first names, by title)."""
    def names(match: Column) -> Column:
        lead, one, two = (F.regexp_extract(match, PERSON, k) for k in (1, 2, 3))
        gender = F.lit("unknown")
        for (_, named), titles in TITLES.items():
            gender = F.when(lead.isin(titles), F.lit(named)).otherwise(gender)
        return F.array(
            F.struct(one.alias("name"), ((two != "") | lead.isin(INTRODUCTIONS)).alias("first"), gender.alias("gender")),
            F.struct(two.alias("name"), F.lit(False).alias("first"), F.lit("unknown").alias("gender")))

    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PERSON), F.lit(0))
    return F.array_distinct(F.filter(F.flatten(F.transform(found, names)), lambda n: n["name"] != ""))


def _stream(key: str, entity: Column, attempt: Column) -> Column:
    """128 hex digits that depend on the key, the entity and the attempt."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), entity), 512)


def _number(stream: Column, place: Column, below: int) -> Column:
    """A number under ``below`` from three hex digits of the stream, counted in a circle."""
    return F.conv(F.substring(F.concat(stream, stream), F.pmod(place * 3, F.lit(125)) + 1, 3), 16, 10).cast("int") % below


def _same_shape(entity: Column, stream: Column, fixed: Column) -> Column:
    """Digits replaced by digits and letters by letters of their case, from place ``fixed`` on."""
    def other(c: Column, k: Column) -> Column:
        def from_set(letters: str) -> Column:
            return F.substring(F.lit(letters), _number(stream, k, len(letters)) + 1, F.lit(1))

        return F.when(k < fixed, c).when(c.rlike("[0-9]"), from_set("0123456789")) \
            .when(c.rlike("[a-z]"), from_set("abcdefghijklmnopqrstuvwxyz")) \
            .when(c.rlike("[A-Z]"), from_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), other), "")


def _with_check_digit(card: Column) -> Column:
    """The card number with its last digit set so that it passes the Luhn check."""
    digits = F.reverse(F.split(F.regexp_replace(card, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, k: F.when(k == 0, 0).when(k % 2 == 0, d.cast("int"))
                          .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    last = F.pmod(-F.aggregate(doubled, F.lit(0), lambda total, d: total + d), F.lit(10)).cast("string")
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), last)


def _name(kind: Column, entity: Column, stream: Column, attempt: Column) -> Column:
    """A first name of the same gender or a family name, in the script of ``entity``; it grows with the attempt."""
    def pick(words: list[str], place: Column) -> Column:
        return F.get(F.array(*map(F.lit, words)), _number(stream, place, len(words)))

    def joined(words: list[str], count: Column, by: str) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda k: pick(words, k)), by)

    script = F.when(entity.rlike(r"^\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))
    made = F.lit(None).cast("string")
    for name, syllables in SYLLABLES.items():
        made = F.when(script == name, F.initcap(joined(syllables, attempt + 3, ""))).otherwise(made)
    for (name, gender), firsts in FIRST_NAMES.items():
        made = F.when((script == name) & (kind == gender), joined(firsts, attempt + 1, "-")).otherwise(made)
    return made


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """A made-up entity of the same type; ``kind`` is one of ``PATTERNS``, a first name's gender or ``family``.

    E-mail addresses go to example.com, IP addresses to a range that is never
    routed, phone numbers keep their country code, cards their issuer's first
    digit and a valid check digit, names their gender and script.
    """
    stream = _stream(key, entity, attempt)
    octets = F.concat_ws(".", (_number(stream, F.lit(0), 15) + 240).cast("string"),
                         *(_number(stream, F.lit(k), 256).cast("string") for k in (1, 2, 3)))
    user = F.substring_index(entity, "@", 1)
    return (
        F.when(kind == "email", F.concat(_same_shape(user, stream, F.lit(0)), F.lit("."), F.substring(stream, 100, 6), F.lit("@example.com")))
        .when(kind == "ip", octets)
        .when(kind == "card", _with_check_digit(_same_shape(entity, stream, F.lit(1))))
        .when(kind == "iban", _same_shape(entity, stream, F.lit(2)))
        .when(kind == "national_id", _same_shape(entity, stream, F.lit(0)))
        .when(kind == "phone", _same_shape(entity, stream, F.length(F.regexp_extract(entity, COUNTRY_CODE, 0))))
        .otherwise(_name(kind, entity, stream, attempt))
    )


def _written_like(mention: Column, code: Column) -> Column:
    """``code`` with the separators of ``mention``."""
    plain = F.regexp_replace(code, "[^0-9A-Za-z]", "")

    def other(c: Column, k: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(mention, F.lit(1), k + 1), "[^0-9A-Za-z]", ""))
        return F.when(c.rlike("[0-9A-Za-z]"), F.substring(plain, place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(mention, ""), other), "")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` for distinct ``entity`` and its ``kind``: no surrogate is shared or real.

    Where surrogates clash, the entity that was tried least often keeps its own
    and the others try again, until none clashes.
    """
    named = staged(entities.select("entity", "kind", F.lit(0).alias("attempt")), "entities")
    while True:
        tried = named.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key))
        tried = staged(tried, "surrogates")
        owners = tried.groupBy("surrogate").agg(F.min(F.struct("attempt", "entity", "kind")).alias("owner"), F.count("*").alias("claims"))
        real = tried.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
        clashes = staged(
            owners.join(real, "surrogate", "left").where("claims > 1 OR real")
            .select("surrogate", F.when(F.col("real").isNull(), F.struct("owner.entity", "owner.kind")).alias("owner")), "clashes")
        if clashes.isEmpty():
            return tried.select("entity", "kind", "surrogate")
        again = F.col("claimed") & ~F.struct("entity", "kind").eqNullSafe(F.col("owner"))
        named = tried.join(clashes.withColumn("claimed", F.lit(True)), "surrogate", "left") \
            .select("entity", "kind", (F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, its ``text`` with surrogates, and the number of replaced ``entities`` by type.

    A first and a family name count as two of type ``person``. A name that is
    also a common word is replaced in the documents where a person has it,
    wherever it is capitalised there.

    A null text stays null. Repeated rows are returned as often as they come.
    Other columns are ignored; an empty table gives an empty result. The text
    is otherwise unchanged, but for control character 1, which becomes 2 in
    texts that have entities.
    """
    text = F.col(text_col)
    cut = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"), people(text).alias("people"),
        F.when(F.contains(text, F.lit("@")), parts(text, CODE)).otherwise(parts(text, WITHOUT_EMAIL)).alias("parts"))
    has_entities = (F.size("parts") > 1) | (F.size("people") > 0)
    counts = "map<string,bigint>"
    clean = cut.where(~has_entities).select("doc_id", "text", F.create_map().cast(counts).alias("entities"))

    # Pieces of the text; those that may be replaced have an entity. Other texts are cut at codes only.
    def piece(part: Column, entity: Column) -> Column:
        return F.struct(part.alias("part"), entity.cast("string").alias("entity"))

    def pieces(part: Column, place: Column) -> Column:
        named = F.transform(parts(part, NAME), lambda word, k: piece(word, F.when(k % 2 == 1, word)))
        return F.when(place % 2 == 1, F.array(piece(part, entity_key(part)))) \
            .when(F.size("people") > 0, named).otherwise(F.array(piece(part, F.lit(None))))

    # Only texts that have entities are kept aside and take part in joins.
    found = staged(cut.where(has_entities).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "people", F.flatten(F.transform("parts", pieces)).alias("pieces")), "found")
    codes = found.select("row", F.explode(F.array_distinct(F.filter("pieces.entity", lambda e: F.contains(e, F.lit(":"))))).alias("entity"))
    names = found.select("row", F.inline("people"))
    is_first = F.avg(F.col("first").cast("int")) > 0.5
    women, men = (F.count_if(F.col("first") & (F.col("gender") == g)) for g in ("female", "male"))
    kinds = names.groupBy(F.col("name").alias("entity")).agg(
        F.when(~is_first, "family").when(women > men, "female").when(men > women, "male").otherwise("unknown").alias("kind"))
    code_kinds = codes.select("entity").distinct().select(
        F.expr("substr(entity, instr(entity, ':') + 1)").alias("entity"), F.substring_index("entity", ":", 1).alias("kind"))
    surrogates = assign_surrogates(code_kinds.union(kinds), key).select(
        F.when(F.col("kind").isin(list(PATTERNS)), F.concat("kind", F.lit(":"), "entity")).otherwise(F.col("entity")).alias("entity"), "surrogate")
    by_row = codes.union(names.select("row", "name").distinct()).join(surrogates, "entity") \
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"))

    def replaced(p: Column) -> Column:
        new = F.col("surrogates")[p["entity"]]
        spaced = F.substring_index(p["entity"], ":", 1).isin(SPACED)
        return F.when(new.isNull(), p["part"]).when(spaced, _written_like(p["part"], new)).otherwise(new)

    def of_type(name: str) -> Column:
        kind = F.lit(name)
        return F.size(F.filter("types", lambda t: t == kind)).cast("long")

    types = F.transform(F.filter("pieces.entity", lambda e: F.map_contains_key("surrogates", F.coalesce(e, F.lit("")))),
                        lambda e: F.when(F.contains(e, F.lit(":")), F.substring_index(e, ":", 1)).otherwise("person"))
    total = F.map_from_entries(F.filter(F.array(*(F.struct(F.lit(t).alias("type"), of_type(t).alias("n")) for t in TYPES)), lambda entry: entry["n"] > 0))
    return clean.union(found.join(by_row, "row").withColumn("types", types).select(
        "doc_id", F.array_join(F.transform("pieces", replaced), "").alias("text"), total.cast(counts)))
