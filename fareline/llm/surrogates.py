"""Replacement of personal data by made-up values of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.columns import brought_back, set_aside
from fareline.llm.storage import cut_lineage

# Titles that tell a person's gender, in several languages and two scripts.
_MALE = "Mr|Herr|Monsieur|Señor|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
_EITHER = "Dr|Prof|Professor|Доктор"
_TITLES = f"{_MALE}|{_FEMALE}|{_EITHER}"
_TITLE = rf"^(?:{_TITLES})\.? "
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_NUMBER = r"^[+(]?\d[\d() .-]*$"
_ADDRESS = r"^(?:\d{1,3}\.){3}\d{1,3}$"
_COUNTRY = r"^\+\d{1,3}"
_MOST_DRAWS = 50
#: Given names come from the list for so many draws, then from syllables.
_LISTED_DRAWS = 3
#: Tasks among which documents with one text are dealt.
_SALTS = 32
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|(?:AKIA|ghp_|sk-|xox[a-z]-)[0-9A-Za-z_-]{12,}+)(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<!\d)\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)",
    "number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"(?<!\p{{L}})(?:{_TITLES})\.? {_NAME}(?: {_NAME})?",
}
PATTERN = "|".join(_PATTERNS.values())

# Given names by gender and script, and syllables of family names by script.
_GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noel Oscar Paul".split(),
    ("female", "latin"): "Anna Berta Clara Diana Emma Flora Greta Helena Irene Julia Karin Laura Maria Nora Olga Paula".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Тимур".split(),
    ("female", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Софья".split(),
}
_SYLLABLES = {
    "latin": "bar bel cor dan del fen gar hal kel lan mar mon nor pel ran sel tan tor val wen".split(),
    "cyrillic": "бар бел вор гал дан зар кол лан мар мон нор пел ран рог сел тан тор фан хал шел".split(),
}


def replace_private_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace mail and network addresses, phone and card numbers, secrets and titled names.

    A replacement is drawn from a keyed hash of the entity, not of its spelling: case doesn't
    count, nor do the punctuation and country code of numbers or a person's title; family
    and given names are drawn by themselves.  So one entity gets one replacement wherever
    and however it occurs ("Mr John Smith", "Mr. Smith"), and it can't be told without the
    key.  Replacements have the same form: digits, letters and case stay in place, names
    keep gender and script; addresses come from ranges that are reserved and never in use.
    All distinct entities of the input are then compared: where two share a replacement, or
    a replacement equals an entity that occurs, another one is drawn until none do.

    Returns the documents with the text column replaced; other columns, null and empty texts
    stay as they are.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(PATTERN), F.lit(0))
    holders = documents.select(F.xxhash64(text).alias("pii_text"), F.explode(F.array_distinct(found)).alias("found"))
    holders = cut_lineage(holders.select("pii_text", F.explode(_entities(F.col("found"))).alias("entity")).distinct())
    redrawn = holders.join(_redrawn(holders.select("entity").distinct(), key), "entity")
    redrawn = redrawn.groupBy("pii_text").agg(F.map_from_entries(F.collect_list(F.struct("entity", "draw"))).alias("pii_draws"))

    def rebuilt(piece: Column) -> Column:
        drawn = F.transform(_entities(piece["found"]), lambda e: _drawn(e, F.coalesce(F.col("pii_draws")[e], F.lit(0)), key))
        return F.concat(piece["before"], F.coalesce(_written(piece["found"], drawn), F.lit("")))

    # Many documents may have one text, or none.
    redrawn = redrawn.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    source = set_aside(documents, text)
    salt = F.pmod(F.xxhash64(*(c for c in source.columns if c != text)), F.lit(_SALTS)).cast("int")
    source = source.withColumns({"pii_text": F.xxhash64(text), "salt": salt}).join(redrawn, ["pii_text", "salt"], "left")
    pieces = F.arrays_zip(F.split(text, PATTERN, -1).alias("before"), found.alias("found"))
    replaced = source.withColumn(text, F.array_join(F.transform(pieces, rebuilt), ""))
    return replaced.select(brought_back(documents.columns, text))


def private_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_private_data(documents, key="corpus")


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """The entities whose first replacement clashes, with the number of the draw that doesn't."""
    drawn = cut_lineage(entities.withColumn("draw", F.lit(0)))
    for _ in range(_MOST_DRAWS):
        named = drawn.withColumn("surrogate", _drawn(F.col("entity"), F.col("draw"), key))
        first = named.groupBy("surrogate").agg(F.min(F.struct("draw", "entity"))["entity"].alias("owner"))
        taken = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("taken"))
        checked = named.join(first, "surrogate").join(taken, "surrogate", "left")
        clash = (F.col("entity") != F.col("owner")) | F.col("taken").isNotNull()
        drawn = cut_lineage(checked.select("entity", (F.col("draw") + clash.cast("int")).alias("draw"), clash.alias("clash")))
        if drawn.where("clash").isEmpty():
            return drawn.where("draw > 0").select("entity", "draw")
    raise RuntimeError("there are more entities of one form than distinct replacements")


def _entities(found: Column) -> Column:
    """What a match stands for, without regard to spelling: one entity, or a person's family and given name."""
    names = F.split(F.lower(F.regexp_replace(found, _TITLE, "")), " ")
    # After a title that tells no gender, the given name's ending does.
    male = found.rlike(rf"^(?:{_MALE})\.? ") | (found.rlike(rf"^(?:{_EITHER})\.? ") & ~names[0].rlike("[aeая]$"))
    gender = F.when(male, "male ").otherwise("female ")
    family = F.concat(F.lit("family "), F.element_at(names, -1))
    return (
        F.when(found.rlike(_TITLE), F.when(F.size(names) > 1, F.array(family, F.concat(gender, names[0]))).otherwise(F.array(family)))
        .when(found.rlike(_NUMBER) & ~found.rlike(_ADDRESS), F.array(F.regexp_replace(F.regexp_replace(found, _COUNTRY, ""), "[^0-9]", "")))
        .otherwise(F.array(F.lower(found)))
    )


def _drawn(entity: Column, draw: Column, key: str) -> Column:
    """The replacement of an entity, an entity of the same kind."""

    def pick(place: Column | int, count: int) -> Column:
        place = F.lit(place) if isinstance(place, int) else place
        return F.pmod(F.xxhash64(F.lit(key), entity, draw, place), F.lit(count)).cast("int")

    def choose(values: list[str], place: int) -> Column:
        return F.get(F.array(*(F.lit(v.lower()) for v in values)), pick(place, len(values)))

    def scrambled(value: Column) -> Column:
        def other(char: Column, i: Column) -> Column:
            letter = F.when(entity.rlike("^[0-9a-f]+$"), pick(i, 6)).otherwise(pick(i, 26))
            return F.when(char.rlike("[0-9]"), pick(i, 10).cast("string")).when(char.rlike("[a-z]"), F.char(letter + 97)).otherwise(char)

        fixed = "^(?:akia|ghp_|sk-|xox[a-z]-)?"
        rest = F.transform(F.split(F.regexp_replace(value, fixed, ""), ""), other)
        return F.concat(F.regexp_extract(value, fixed, 0), F.array_join(rest, ""))

    def person(script: str) -> Column:
        syllables = F.concat(*(choose(_SYLLABLES[script], -k) for k in (1, 2, 3, 4)))
        # Later draws have names enough for any number of people.
        more = F.concat(*(choose(_SYLLABLES[script], -k) for k in (6, 7, 8)))
        syllables = F.when(draw < _LISTED_DRAWS, syllables).otherwise(F.concat(syllables, more))

        def given(gender: str, ending: str) -> Column:
            listed = choose(_GIVEN[gender, script], -5)
            return F.concat(F.lit(f"{gender} "), F.when(draw < _LISTED_DRAWS, listed).otherwise(F.concat(syllables, F.lit(ending))))

        male, female = (given("male", ""), given("female", "а")) if script == "cyrillic" else (given("male", "o"), given("female", "a"))
        return F.when(entity.startswith("family "), F.concat(F.lit("family "), syllables)).when(entity.startswith("male "), male).otherwise(female)

    domain = F.concat(F.lit("@mail"), pick(-1, 100_000).cast("string"), F.lit(".example."), choose(["com", "net", "org"], -2))
    address = F.concat_ws(".", (pick(-1, 16) + 240).cast("string"), *(pick(-k, 256).cast("string") for k in (2, 3, 4)))
    return (
        F.when(entity.contains("@"), F.concat(scrambled(F.substring_index(entity, "@", 1)), domain))
        .when(entity.rlike(_ADDRESS), address)
        .when(entity.contains(" "), F.when(entity.rlike(r" \p{IsCyrillic}"), person("cyrillic")).otherwise(person("latin")))
        .otherwise(scrambled(entity))
    )


def _written(found: Column, drawn: Column) -> Column:
    """The replacements in the form of the match; null for null."""
    names = F.transform(F.reverse(drawn), lambda d: F.initcap(F.substring_index(d, " ", -1)))
    country = F.regexp_extract(found, _COUNTRY, 0)
    digits = F.split(drawn[0], "")
    gaps = F.split(F.regexp_replace(found, _COUNTRY, ""), "[0-9]", -1)
    number = F.concat(country, F.array_join(F.zip_with(gaps, digits, lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), ""))
    # Letters take the case of those that they replace; all of what is longer takes that of the match.
    upper = found == F.upper(found)
    local = F.zip_with(
        F.split(F.substring_index(found, "@", 1), ""),
        F.split(F.substring_index(drawn[0], "@", 1), ""),
        lambda old, new: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new),
    )
    domain = F.regexp_extract(drawn[0], "@.*", 0)
    return (
        F.when(found.rlike(_TITLE), F.concat(F.substring_index(found, " ", 1), F.lit(" "), F.array_join(names, " ")))
        .when(found.rlike(_ADDRESS), drawn[0])
        .when(found.rlike(_NUMBER), number)
        .when(found.isNotNull(), F.concat(F.array_join(local, ""), F.when(upper, F.upper(domain)).otherwise(domain)))
    )
