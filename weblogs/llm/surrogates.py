"""Personal data replaced by surrogates of the same kind.

E-mail addresses, IP addresses, card and phone numbers, access keys, assigned
secrets and titled names are found by pattern.  Each gets a surrogate derived
from a secret key and the entity itself, so an entity has the same surrogate
wherever it occurs, and nobody can reverse it without the key.  A surrogate
keeps the entity's format: digits for digits, letters of the same case and
script, valid octets, the gender that a name's title states.  Surrogates that
two entities share, or that are themselves real entities, are drawn again until
all are distinct.

Scale: surrogates are computed in place.  Only distinct entities are shuffled
to find collisions, and only the few redrawn ones are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.session import materialize

_FEMALE = r"Mrs\.?|Ms\.?|Miss|Frau|Mme|Madame|Señora|Sra\.?|Г-жа|Госпожа"
_MALE = r"Mr\.?|Herr|Monsieur|Señor|Sr\.?|Г-н|Господин"
#: Small words inside names, as in "von der Leyen".
_PARTICLE = r"(?:von|van|vom|zu|zur|zum|der|den|dem|de|del|la|las|los|du|des|le|da|di|dos|y|e)"
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Ways to write a phone number.  The looser ones come last, so that they take no number that follows.
_PHONES = (
    r"(?:\+\d{1,3}[ -]?)?(?:\(\d{2,4}\)[ -]?|\d{2,4}[ -])\d{3,4}[ -]?\d{3,4}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}\.)\d{3}[.-]\d{4}",
    r"(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d|0\d)(?:[ .-]\d{2}){4}",
    r"(?:\+\d{1,3}[ .-]?\d{2,3}|0\d{2,4}|[6-9]\d{2})(?:[ .-]\d{2}){3}",
    r"(?<![.,])0\d{1,4}[/.]?\d{6,8}",
    r"\+\d{8,15}",
    r"\+\d(?:[ ./()-]{0,2}\d){7,14}",
)
#: Kinds of entities in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?i:password|passwd|token|secret|api_key)\s?[=:]\s?[\"']?(?=[_/+-]*+[A-Za-z0-9])[\w/+-]{8,}+[\"']?",
    "access_key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){3}(?![\d-])",
    "phone": rf"(?<![\w+])(?:{'|'.join(rf'{p}(?!\w)' for p in _PHONES)})",
    "name": rf"(?<!\w)(?:{_FEMALE}|{_MALE})(?:(?: {_PARTICLE}){{0,3}} \p{{Lu}}(?:[\p{{L}}'-]+|\.))+",
}
#: Attempts at a surrogate as long as the entity.
SAME_LENGTH = 4
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def kind(entity: Column) -> Column:
    """Which kind of entity a match is."""
    found = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(found)
    return found


def _canonical(entity: Column) -> Column:
    """What the writings of one entity have in common: case, and in numbers the separators, don't count."""
    numbers = kind(entity).isin("card", "phone")
    return F.when(numbers, F.regexp_replace(entity, r"\D", "")).otherwise(F.lower(entity))


def _draw(secret: str, entity: Column, attempt: Column, place: Column, choices: int) -> Column:
    """A keyed number below ``choices`` for one place of an entity."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(secret), entity, attempt.cast("string"), place.cast("string")), 256)
    return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % choices).cast("int")


def _same_format(secret: str, text: Column, entity: Column, attempt: Column) -> Column:
    """Every digit and letter replaced by one of its kind; everything else as it is."""
    def swap(char: Column, place: Column) -> Column:
        pick = lambda letters: F.substring(F.lit(letters), _draw(secret, entity, attempt, place, len(letters)) + 1, F.lit(1))
        return (F.when(char.rlike("[0-9]"), pick("0123456789")).when(char.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
                .when(char.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(char))

    # A short entity may have no free surrogate of its length, so later attempts are longer.
    more = F.when(attempt >= SAME_LENGTH, F.substring(F.sha2(F.concat_ws("\x1f", F.lit(secret), entity, attempt.cast("string")), 256), 1, 12))
    return F.concat(F.array_join(F.transform(F.split(text, ""), swap), ""), F.coalesce(more, F.lit("")))


def _name(secret: str, part: Column, female: Column, attempt: Column) -> Column:
    """A made-up name in the script of ``part``, with an ending that fits the gender."""
    entity = F.lower(part)

    def build(consonants: str, vowels: str, endings: tuple[str, str]) -> Column:
        syllable = lambda i: F.concat(
            F.substring(F.lit(consonants), _draw(secret, entity, attempt, F.lit(2 * i), len(consonants)) + 1, F.lit(1)),
            F.substring(F.lit(vowels), _draw(secret, entity, attempt, F.lit(2 * i + 1), len(vowels)) + 1, F.lit(1)))
        return F.initcap(F.concat(*map(syllable, range(4)), F.when(female, endings[0]).otherwise(endings[1])))

    return F.when(part.rlike(r"\p{IsCyrillic}"), build("бвгдзклмнпрст", "аеиоу", ("на", "н"))).otherwise(
        build("bdfgklmnprstv", "aeiou", ("na", "n")))


def surrogate(secret: str, entity: Column, attempt: Column) -> Column:
    """The surrogate of an entity at the given attempt."""
    same = _canonical(entity)
    part = lambda pattern: F.regexp_extract(entity, pattern, 1)
    octets = F.concat_ws(".", *(
        (_draw(secret, same, attempt, F.lit(i), 254) + 1).cast("string") for i in range(4)))
    digits = lambda keep: F.concat(part(f"^({keep})"), _number(secret, F.regexp_replace(entity, f"^{keep}", ""), same, attempt))
    parts = F.split(entity, " ")
    title, names = parts[0], F.slice(parts, F.lit(2), F.size(parts))
    female = title.rlike(f"^(?:{_FEMALE})$")
    of_kind = kind(entity)
    swapped = lambda keep_before, keep_after: F.concat(
        part(f"^({keep_before})"), _same_format(secret, part(f"^{keep_before}(.*?){keep_after}$"), same, attempt),
        part(f"({keep_after})$"))
    return (F.when(of_kind == "email", swapped("", r"\.[^.@]+"))
            .when(of_kind == "secret", swapped(r"\w+\s?[=:]\s?[\"']?", r"[\"']?"))
            .when(of_kind == "access_key", swapped("[A-Z]{4}", ""))
            .when(of_kind == "ip", octets)
            .when(of_kind == "card", digits(r"\d"))
            .when(of_kind == "phone", digits(f"(?:{_COUNTRY})?"))
            .otherwise(F.concat(title, F.lit(" "), F.array_join(
                F.transform(names, lambda n: F.when(n.rlike(r"^\p{Lu}"), _name(secret, n, female, attempt)).otherwise(n)), " "))))


def _number(secret: str, text: Column, entity: Column, attempt: Column) -> Column:
    """New digits, the same ones however the number is separated."""
    def swap(char: Column, place: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(text, F.lit(1), place + 1), r"\D", ""))
        return F.when(char.rlike("[0-9]"), _draw(secret, entity, attempt, nth, 10).cast("string")).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def redrawn(docs: DataFrame, secret: str) -> DataFrame:
    """Entities (canonical ``same``) whose first surrogate collided, with the ``attempt`` that gave a distinct one."""
    found = docs.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("entity"))
    real = materialize(found.groupBy(_canonical(F.col("entity")).alias("same")).agg(F.min("entity").alias("entity")),
                       "entities")
    drawn = real.withColumn("attempt", F.lit(0))
    taken = real.select(F.col("same").alias("taken_by"))
    while True:
        made = drawn.withColumn("surrogate", surrogate(secret, F.col("entity"), F.col("attempt"))).withColumn(
            "value", _canonical(F.col("surrogate")))
        later = F.row_number().over(Window.partitionBy("value").orderBy("same")) > 1
        tried = materialize(made.withColumn("later", later).join(
            taken, F.col("value") == F.col("taken_by"), "left").select(
            "same", "entity", "attempt", (F.col("later") | F.col("taken_by").isNotNull()).alias("collides")), "surrogates")
        if not tried.where("collides").limit(1).count():
            return tried.where("attempt > 0").select("same", "attempt")
        drawn = tried.select("same", "entity", (F.col("attempt") + F.col("collides").cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and the number of replacements in ``n_replaced``.

    A null text stays null; texts without entities stay as they are.  The same
    secret gives the same surrogates over the same corpus.  An input column
    named n_replaced is replaced.
    """
    again = materialize(redrawn(docs, secret), "redrawn")
    key = F.xxhash64("doc_id", "text")
    names = [c for c in docs.columns if c != "n_replaced"]
    entities = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    attempts = docs.select(key.alias("doc"), F.explode(F.array_distinct(entities)).alias("entity")).withColumn(
        "same", _canonical(F.col("entity"))).join(again, "same").groupBy("doc").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("attempts"))
    attempts = materialize(attempts, "redrawn-by-document")

    rows = docs.select(F.struct(*names).alias("row"), key.alias("doc"), entities.alias("entities")).join(
        attempts, "doc", "left")
    new = F.transform("entities", lambda e: surrogate(
        secret, e, F.coalesce(F.try_element_at("attempts", e), F.lit(0))))
    between = F.split("row.text", ENTITY)
    text = F.when(F.size("entities") > 0, F.array_join(F.flatten(F.zip_with(
        between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")).otherwise(F.col("row.text"))
    return rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in names),
                       F.greatest(F.size("entities"), F.lit(0)).alias("n_replaced"))
