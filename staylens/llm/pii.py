"""Replaces personal data and credentials in texts with keyed stand-ins of the same kind.

The same entity gets the same stand-in everywhere, so texts stay coherent; different
entities get different ones. Stand-ins keep the format: digits stay digits, letters keep
their case and script, and a person's form of address decides the gender of the given
name. Given names and surnames have stand-ins of their own, and a name that follows a form
of address is replaced everywhere in the document, also where it stands alone. Without the
key they can't be linked back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import stored

#: A plus sign, a country code and 7 to 14 digits in groups of any size, the first perhaps in brackets.
INTERNATIONAL = r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?(?:\d[ ./-]?){5,12}\d|(?:\d[ ./-]?){6,13}\d)(?!\w)"

#: What counts as an entity. The kind is the first pattern that matches the whole entity.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"\b(?=[0-9a-f]*[0-9])[0-9a-f]{16,}+\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"\b(?:\d{4}[ -]?){3}\d{1,7}\b",
    "phone": rf"(?<![\w+])(?:(?!\+1){INTERNATIONAL}|(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}(?!\w)|{INTERNATIONAL})",
    "woman": r"(?<=\b(?:Mrs\.?|Ms\.?|Frau|Mme|Sra\.?|г-жа) )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?",
    "man": r"(?<=\b(?:Mr\.?|Herr|(?<!\.)M\.|Sr\.?|г-н) )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())

#: Any capitalised word that is not the beginning of an address, as it may be a name.
WORD = r"(?<![\p{L}\p{N}_])\p{Lu}\p{Ll}++(?![\p{L}\p{N}_]|[A-Za-z0-9._%+-]*+@)"

#: Given names by gender and script, and syllables from which surnames are made.
NAMES = {
    ("woman", "latin"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("man", "latin"): ["Adam", "David", "Erik", "Jonas", "Martin", "Oscar", "Paul", "Thomas"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
    ("man", "cyrillic"): ["Антон", "Борис", "Иван", "Максим", "Олег", "Павел", "Пётр", "Юрий"],
}
SYLLABLES = {
    "latin": ["ba", "de", "ki", "lo", "mar", "nel", "ros", "tan", "vi", "zu", "fen", "gor", "hal", "jen", "pol", "wes"],
    "cyrillic": ["ба", "де", "ки", "ло", "мар", "нел", "рос", "тан", "ви", "зу", "фен", "гор", "хал", "жен", "пол", "вес"],
}


#: Forms of address and key prefixes. A text without any of them, digits and @ holds no entity.
INTRODUCTIONS = ("Mr", "Ms", "Frau", "Herr", "Mme", "M.", "Sr", "г-", "AKIA", "ASIA")


def _hint() -> Column:
    """A quick test that spares most texts the search for entities."""
    hint = F.col("text").rlike("[0-9@]")
    for introduction in INTRODUCTIONS:
        hint = hint | F.contains("text", F.lit(introduction))
    return hint


def _kind(entity: Column) -> Column:
    kind = F.when(entity.rlike(f"^(?:{PATTERNS['email']})$"), "email")
    for name in ("access_key", "secret", "ip", "card", "phone"):
        kind = kind.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind


def _draw(digest: Column, at: Column | int, choices: int) -> Column:
    """A number below ``choices`` from four hex digits of the digest, which repeats after 64 draws."""
    place = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(32)) * 4 + 1
    return F.pmod(F.conv(F.substring(digest, place, F.lit(4)), 16, 10).cast("int"), F.lit(choices))


def _same_format(entity: Column, digest: Column) -> Column:
    """Every digit and ASCII letter redrawn within its class; hex letters stay hex in secrets."""

    def redrawn(char: Column, at: Column) -> Column:
        hexadecimal = F.col("kind") == "secret"
        return (
            F.when(char.rlike("[0-9]"), _draw(digest, at, 10).cast("string"))
            .when(hexadecimal, F.substring(F.lit("abcdef"), _draw(digest, at, 6) + 1, F.lit(1)))
            .when(char.rlike("[a-z]"), F.char(_draw(digest, at, 26) + ord("a")))
            .when(char.rlike("[A-Z]"), F.char(_draw(digest, at, 26) + ord("A")))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(entity, ""), redrawn), "")


def _name(entity: Column, digest: Column) -> Column:
    """A given name or three syllables, and one more syllable at each attempt, so names never run out."""

    def built(script: str) -> Column:
        syllables = F.lit(SYLLABLES[script])

        def joined(least: int) -> Column:
            drawn = F.transform(F.sequence(F.lit(0), F.col("attempt") + least), lambda at: F.element_at(syllables, _draw(digest, at, 16) + 1))
            return F.array_join(F.slice(drawn, F.lit(2), F.col("attempt") + least), "")

        given = F.when(F.col("kind") == "woman", F.lit(NAMES["woman", script])).when(F.col("kind") == "man", F.lit(NAMES["man", script]))
        given = F.element_at(given, _draw(digest, 0, 8) + 1)
        return F.coalesce(F.concat(given, joined(0)), F.initcap(joined(3)))

    return F.when(entity.rlike(r"\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))


def _stand_in(key: str) -> Column:
    """The stand-in of ``entity`` (of ``kind``) at the given ``attempt``.

    The kinds ``woman`` and ``man`` are given names.
    """
    entity = F.col("entity")
    digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", F.lower(entity), F.col("attempt").cast("string")), 512)
    ip = F.concat_ws(".", *[(_draw(digest, at, 254) + 1).cast("string") for at in range(4)])
    top = F.substring_index(entity, ".", -1)
    # One more letter at each attempt, as short addresses could run out too.
    longer = F.translate(F.substring(digest, F.lit(1), F.col("attempt")), "0123456789", "ghijklmnop")
    email = F.concat(longer, _same_format(F.substring(entity, F.lit(1), F.length(entity) - F.length(top)), digest), top)
    phone_code = F.regexp_extract(entity, r"^(\+\d{1,3}[ .-])?", 1)
    phone = F.concat(phone_code, _same_format(F.substring(entity, F.length(phone_code) + 1, F.length(entity)), digest))
    access_key = F.concat(F.substring(entity, 1, 4), _same_format(F.substring(entity, F.lit(5), F.length(entity)), digest))
    return (
        F.when(F.col("kind") == "ip", ip)
        .when(F.col("kind") == "email", email)
        .when(F.col("kind") == "phone", phone)
        .when(F.col("kind") == "access_key", access_key)
        .when(F.col("kind").isin("woman", "man", "surname"), _name(entity, digest))
        .otherwise(_same_format(entity, digest))
    )


def stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind``, ``stand_in`` for distinct entities, no two of which share a stand-in.

    A stand-in that another entity has, or that is itself an entity of the corpus, is
    drawn again for all but the first entity concerned, until none is left.
    """
    drawn = stored(entities.select("entity", "kind").distinct().withColumn("attempt", F.lit(0)).withColumn("stand_in", _stand_in(key)))
    while True:
        shared = drawn.groupBy("stand_in").agg(F.min(F.struct("entity", "kind")).alias("first"))
        real = drawn.select(F.col("entity").alias("stand_in"), F.lit(True).alias("real")).distinct()
        checked = drawn.join(shared, "stand_in").join(real, "stand_in", "left")
        clash = F.col("real").isNotNull() | (F.struct("entity", "kind") != F.col("first"))
        checked = checked.select("entity", "kind", clash.alias("clash"), "attempt", "stand_in")
        if checked.filter("clash").isEmpty():
            return drawn.select("entity", "kind", "stand_in")
        again = checked.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int"))
        drawn = stored(again.withColumn("stand_in", F.when(F.col("clash"), _stand_in(key)).otherwise(F.col("stand_in"))).drop("clash"))


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """The documents with stand-ins in ``text``, and ``n_entities`` added (replacing a column of that name).

    Null texts stay null with no entities. Texts without entities are passed through
    and never shuffled.
    """
    kept = [c for c in docs.columns if c.lower() not in {"n_entities", "_row", "_found", "_names", "_women"}]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    has_any = F.coalesce(_hint() & F.col("text").rlike(ANY), F.lit(False))
    women = F.regexp_extract_all("text", F.lit(f"({PATTERNS['woman']})"), 1)
    found = docs.filter(has_any).withColumn("_row", F.struct("doc_id", F.xxhash64("text"))).withColumn("_women", women)
    entities = F.array_distinct(F.regexp_extract_all("text", F.lit(f"({ANY})"), 1))
    each = found.select("_row", "_women", F.explode_outer(entities).alias("entity"))
    gender = F.when(F.array_contains("_women", F.col("entity")), "woman").otherwise("man")
    words = F.split("entity", " ")
    parts = F.when(_kind(F.col("entity")).isNotNull(), F.array(F.struct("entity", _kind(F.col("entity")).alias("kind"))))
    surname = F.struct(F.element_at(words, -1).alias("entity"), F.lit("surname").alias("kind"))
    given = F.struct(F.element_at(words, 1).alias("entity"), gender.alias("kind"))
    parts = parts.when(F.size(words) > 1, F.array(given, surname)).otherwise(F.array(surname))
    each = stored(each.select("_row", F.explode_outer(parts).alias("part")).select("_row", "part.*"))
    # Given names are listed with their gender, as one document may have a woman and a man of that name.
    listed = F.when(F.col("kind").isin("woman", "man"), F.concat_ws(" ", "kind", "entity")).otherwise(F.col("entity"))
    names = (
        each.join(stand_ins(each, key), ["entity", "kind"])
        .groupBy("_row")
        .agg(F.map_from_entries(F.collect_set(F.struct(listed.alias("entity"), "stand_in"))).alias("_names"))
    )

    def stand_in(entity: Column) -> Column:
        """That of a whole entity, of a full name or of a name that stands alone; null for other words."""
        name, first, last = F.col("_names"), F.substring_index(entity, " ", 1), F.substring_index(entity, " ", -1)
        woman, man = (F.element_at(name, F.concat(F.lit(f"{gender} "), first)) for gender in ("woman", "man"))
        given = F.when(F.array_contains("_women", entity), woman).otherwise(F.coalesce(man, woman))
        full = F.when(F.instr(entity, " ") > 0, F.concat(given, F.lit(" "), F.element_at(name, last)))
        return F.coalesce(F.element_at(name, entity), full, given)

    either = f"{ANY}|{WORD}"
    pieces = F.zip_with(F.split("text", either, -1), "_found", lambda text, entity: F.concat(text, F.coalesce(stand_in(entity), entity, F.lit(""))))
    replaced = found.join(names, "_row").withColumn("_found", F.regexp_extract_all("text", F.lit(f"({either})"), 1)).select(
        *[F.array_join(pieces, "").alias(c) if c == "text" else F.col(f"`{c}`") for c in kept],
        F.size(F.filter("_found", lambda entity: stand_in(entity).isNotNull())).cast("bigint").alias("n_entities"),
    )
    return docs.filter(~has_any).withColumn("n_entities", F.lit(0).cast("bigint")).union(replaced)
