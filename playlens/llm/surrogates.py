"""Replaces personal data by surrogates that keep type, script and format.

Every detected value gets a replacement drawn from a secret key, the same one
wherever the value occurs. Phone and card numbers are permuted among all
numbers of their length. Other draws that two values share, or that equal a value
from the texts, are repeated, so different people and accounts stay different.
People are known by a title; their names are then found without it as well. A
surname has one surrogate, alone and after given names, so mentions stay linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import NO_ID, on_texts
from playlens.session import checkpoint_root

_TITLES = {"m": "Mr|Herr|Monsieur|Señor|Sr|Г-н", "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"}
_NAME = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?"
#: Kinds of personal data and their patterns; earlier ones win where two begin
#: at the same place. Names are known by the title before them.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"\b(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{32,}\b",
    "ip": r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b",
    "card": r"\b[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}\b",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}\b|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b",
    "name_m": rf"(?=\p{{Lu}})(?<=\b(?:{_TITLES['m']})\.? ){_NAME}",
    "name_f": rf"(?=\p{{Lu}})(?<=\b(?:{_TITLES['f']})\.? ){_NAME}",
}
PATTERN = "|".join(f"({p})" if kind == "name_f" else p for kind, p in KINDS.items())
#: Any text with personal data matches this, which is much faster to test.
HINT = rf"[0-9@]|(?=[MHFSГ])(?:{_TITLES['m']}|{_TITLES['f']})\.? "
#: Texts without this name nobody.
_TITLED = rf"(?=[MHFSГ])(?:{_TITLES['m']}|{_TITLES['f']})\.? \p{{Lu}}"
#: Given names by gender and script, and syllables that surnames are made of.
NAMES = {
    ("name_m", "latin"): "Adam Bruno Carlos David Emil Felix Georg Hugo Ivan Jonas Karl Lukas Martin Noah Oskar Pablo".split(),
    ("name_f", "latin"): "Anna Bianca Clara Diana Elena Frida Greta Helena Irene Julia Klara Laura Maria Nina Olga Paula".split(),
    ("name_m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Юрий".split(),
    ("name_f", "cyrillic"): "Анна Белла Вера Галина Дарья Елена Жанна Инна Клара Лидия Мария Нина Ольга Полина Софья Юлия".split(),
}
SYLLABLES = {"latin": "ba be do du fa fe ga ka ke la li lo ma mi mo na no pa ra re ri ro sa se so ta te ti to va ve vo".split(),
             "cyrillic": "ба бе до ду фа фе га ка ке ла ли ло ма ми мо на но па ра ре ри ро са се со та те ти то ва ве во".split()}


def _kind(value: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        if not kind.startswith("name"):
            found = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def _names(kind: str) -> Column:
    """Names that follow a title of this gender in the text, and their surnames."""
    names = F.regexp_extract_all("text", F.lit(KINDS[kind]), F.lit(0))
    return F.array_union(names, F.transform(names, lambda n: F.substring_index(n, " ", -1)))


def _pattern() -> Column:
    """PATTERN, and as second group the names that the text gives a title anywhere.

    Names are in descending order, so one comes before its own beginning.
    """
    known = F.array_join(F.sort_array(F.array_union(_names("name_m"), _names("name_f")), asc=False), "|")
    repeats = F.concat(F.lit(rf"{PATTERN}|(?<![\p{{L}}\p{{N}}])("), known, F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.col("text").rlike(_TITLED) & (known != ""), repeats).otherwise(F.lit(PATTERN))


def entities(docs: DataFrame) -> DataFrame:
    """Every detected value: _doc, _text (hash of the text), at, kind, value and what it refers to.

    Written forms of one number, such as phones with other separators, and
    addresses in other cases refer to the same.
    """
    place = lambda group: F.regexp_extract_all("text", F.col("_pattern"), F.lit(group))
    named = F.col("_pattern") != PATTERN
    found = (docs.where(F.col("text").rlike(HINT)).withColumn("_pattern", _pattern())
             .select("_doc", "_text", place(0).alias("_every"), F.when(named, place(1)).alias("_women"),
                     F.when(named, place(2)).alias("_repeats"), F.when(named, _names("name_f")).alias("_female"))
             .select("*", F.posexplode("_every").alias("at", "value")))
    # A mention's own title tells the gender; one without takes it from the titled ones.
    female = (F.get("_women", "at") != "") | ((F.get("_repeats", "at") != "") & F.array_contains("_female", F.col("value")))
    kind = F.coalesce(_kind(F.col("value")), F.when(female, "name_f").otherwise("name_m"))
    digits = F.regexp_replace("value", "[^0-9]", "")
    return found.select("_doc", "_text", "at", kind.alias("kind"), "value").withColumn(
        "same", F.when(F.col("kind").isin("phone", "card"), digits).when(F.col("kind").startswith("name"), F.col("value"))
        .otherwise(F.lower("value")))


def _draw(key: str, *parts: Column | str, below: int) -> Column:
    """A keyed number from 0 to below - 1 that nobody can trace back without the key."""
    text = F.concat_ws("|", F.lit(key), "kind", "same", "_try", *parts)
    return (F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long") % below).cast("int")


def _permuted(key: str, rounds: int = 4) -> Column:
    """Another number with as many digits as ``same``; different numbers stay different.

    The first digit, a country zone or card network, stays. A keyed Feistel
    permutation of the others is followed by one step to the next number and
    taken back, so that no number is its own replacement.
    """
    digits = F.char_length("same") - 1
    widths = {"l": F.floor(digits / 2).cast("int"), "r": F.ceil(digits / 2).cast("int")}
    part = lambda start, width: F.substring("same", start, width).cast("long")

    def one(s: Column, turn: Column) -> Column:
        def moved(half: str, other: str) -> Column:
            text = F.concat_ws("|", F.lit(key), "kind", digits.cast("string"), F.abs(turn).cast("string"), s[other].cast("string"))
            noise = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
            step = F.when(turn == 0, F.lit(1).cast("long")).otherwise(F.sign(turn).cast("long") * noise)
            return F.pmod(s[half] + step, F.pow(F.lit(10.0), widths[half]).cast("long"))

        left = turn % 2 != 0
        return F.struct(F.when(left, moved("l", "r")).otherwise(s["l"]).alias("l"),
                        F.when(left, s["r"]).otherwise(moved("r", "l")).alias("r"))

    turns = F.array(*[F.lit(i) for i in [*range(1, rounds + 1), 0, *range(-rounds, 0)]])
    start = F.struct(part(F.lit(2), widths["l"]).alias("l"), part(widths["l"] + 2, widths["r"]).alias("r"))
    return F.aggregate(turns, start, one, lambda s: F.concat(
        F.substring("same", 1, 1), *[F.lpad(s[half].cast("string"), width, F.lit("0")) for half, width in widths.items()]))


def _surrogate(key: str) -> Column:
    """The replacement of ``same``, of the same kind, length and script.

    Every new try makes names longer, so that there are enough for any number of people.
    """
    def each(digit: str, letter: str) -> Column:
        def one(c: Column, i: Column) -> Column:
            pick = lambda letters: F.substring(F.lit(letters), _draw(key, i.cast("string"), below=len(letters)) + 1, F.lit(1))
            return F.when(c.rlike("[0-9]"), pick(digit)).when(c.rlike(r"\p{L}"), pick(letter)).otherwise(c)
        return F.array_join(F.transform(F.split("same", ""), one), "")

    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        _draw(key, i.cast("string"), below=254) + 1).cast("string")), ".")
    # example.net is reserved, so the address can't belong to anybody.
    email = F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), "kind", "same", "_try"), 256), 1, 16), F.lit("@example.net"))
    name = F.lit(None).cast("string")
    for (kind, script), given in NAMES.items():
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        surname = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), F.col("_try") + 4), lambda i: F.get(
            parts, _draw(key, i.cast("string"), below=32))), ""))
        first = F.array_join(F.transform(F.sequence(F.lit(0), F.col("_try")), lambda i: F.get(
            F.array(*map(F.lit, given)), _draw(key, "family", i.cast("string"), below=len(given)))), "-")
        fits = F.col("same").rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic")
        name = (F.when(fits & (F.col("kind") == kind), first).when(fits & (F.col("kind") == "surname"), surname)
                .otherwise(name))
    return (F.when(F.col("kind") == "email", email).when(F.col("kind") == "ip", address)
            .when(F.col("kind").isin("phone", "card"), _permuted(key))
            .when(F.col("kind") == "secret", each("0123456789", "abcdef")).otherwise(name))


def choose(found: DataFrame, key: str) -> DataFrame:
    """kind, same and surrogate: one for each value, no two alike.

    None is a value of the texts, except that a permuted number can be another one's original.
    Surnames and given names are drawn apart: a surname differs from all others,
    a given name from those of the same gender and surname.
    """
    checkpoint_root(found.sparkSession)
    wanted = found.select("kind", "same").distinct().checkpoint()
    is_name, last = F.col("kind").startswith("name"), F.substring_index("same", " ", -1)
    part = lambda kind, family, same: F.struct(kind.alias("kind"), family.alias("family"), same.alias("same"))
    surname, whole = part(F.lit("surname"), F.lit(""), last), part(F.col("kind"), F.lit(""), F.col("same"))
    given = part(F.col("kind"), last, F.substring_index("same", " ", 1))
    parts = (F.when(~is_name, F.array(whole)).when(F.contains("same", F.lit(" ")), F.array(surname, given))
             .otherwise(F.array(surname)))
    values = wanted.select(F.explode(parts).alias("_part")).select("_part.*").distinct().withColumn("_try", F.lit(0)).checkpoint()
    # Permuted numbers can't collide, and in a crowded range all are some value of the texts.
    taken = values.where(~F.col("kind").isin("phone", "card")).select("kind", "family", F.col("same").alias("surrogate"), F.lit(True).alias("_taken"))
    open_, done = values, None
    while True:
        drawn = open_.withColumn("surrogate", _surrogate(key)).withColumn("_settled", F.lit(False))
        every = drawn if done is None else done.unionByName(drawn)
        # A settled value keeps its surrogate; among new ones the smallest value does.
        first = every.groupBy("kind", "family", "surrogate").agg(F.min(F.struct(~F.col("_settled"), "same")).alias("_first"))
        judged = (every.join(first, ["kind", "family", "surrogate"]).join(taken, ["kind", "family", "surrogate"], "left")
                  .withColumn("_settled", (F.col("_first.same") == F.col("same")) & F.col("_taken").isNull())
                  .select("kind", "family", "same", "_try", "surrogate", "_settled").checkpoint())
        done = judged.where("_settled")
        open_ = judged.where("NOT _settled").select("kind", "family", "same", (F.col("_try") + 1).alias("_try"))
        if open_.isEmpty():
            break
    surnames = done.where("kind = 'surname'").select(F.col("same").alias("family"), F.col("surrogate").alias("_last"))
    firsts = done.where("family != ''").select("kind", "family", F.concat_ws(" ", "same", "family").alias("same"),
                                               F.col("surrogate").alias("_first"))
    names = (wanted.where(is_name).withColumn("family", last).join(surnames, "family").join(firsts, ["kind", "family", "same"], "left")
             .select("kind", "same", F.concat_ws(" ", "_first", "_last").alias("surrogate")))
    return done.where("family = '' AND kind != 'surname'").select("kind", "same", "surrogate").unionByName(names)


def _written(value: Column, surrogate: Column) -> Column:
    """The surrogate's digits in the places of the value's digits."""
    def one(c: Column, i: Column) -> Column:
        before = F.char_length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(c.rlike("[0-9]"), F.substring(surrogate, before, F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(value, ""), one), "")


@on_texts
def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """All rows with ``text`` rewritten; adds ``entities``, the kind and surrogate of each place.

    Null texts stay null and have no entities. Equal values get equal
    surrogates in all documents, and another key gives other surrogates. A name
    without a title is replaced where the same text has it, or its surname's
    bearer, with one.
    """
    keyed = docs.withColumns({"_doc": F.coalesce("doc_id", F.lit(NO_ID)), "_text": F.xxhash64("text")})
    found = entities(keyed)
    chosen = choose(found, key)
    new = F.when(F.col("kind").isin("phone", "card"), _written(F.col("value"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    by_doc = (found.join(chosen, ["kind", "same"]).select("_doc", "_text", F.struct("at", "kind", new.alias("surrogate")).alias("e"))
              .groupBy("_doc", "_text").agg(F.array_sort(F.collect_set("e")).alias("_found")))
    none = F.array().cast("array<struct<at:int,kind:string,surrogate:string>>")
    joined = keyed.join(by_doc, ["_doc", "_text"], "left").withColumn("entities", F.coalesce("_found", none))
    between = F.split("text", _pattern(), -1)
    rebuilt = F.array_join(F.transform(between, lambda part, i: F.concat(
        part, F.coalesce(F.get("entities", i).surrogate, F.lit("")))), "")
    return joined.withColumn("text", F.when(F.size("entities") == 0, F.col("text")).otherwise(rebuilt)).select(*docs.columns, "entities")
