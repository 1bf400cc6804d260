"""Replace personal data by surrogates that keep kind, format, script and gender.

A surrogate follows from a secret key and the entity alone, so an entity gets the same one
wherever it occurs, however it is written. Surrogates are checked across the corpus: if two entities would get the same one, or
one that is a real entity, it is drawn again. All of it is built-in functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeready.llm.frames import broadcast_if_small
from chargeready.session import reliable_checkpoint

LETTERS = "abcdefghijklmnopqrstuvwxyz"
MALE_TITLES = "Mr|Herr|Monsieur|Sr|Señor|[Гг]осподин|[Гг]-н|[Мм]истер"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|[Гг]оспожа|[Гг]-жа|[Мм]иссис"
NAME = r"\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+)?"
IPV4, HEX = r"(?:\d{1,3}\.){3}\d{1,3}", "[0-9A-Fa-f]{1,4}"
KINDS = {
    # A domain has 127 labels at most; an open number of them could exhaust the stack.
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++(?=\.)){0,125}\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    # Eight groups, or fewer around a double colon; a digit or a group of four tells it from names in program text.
    "ipv6": rf"(?<![\w:.])(?=[0-9A-Fa-f:]*(?:\d|[0-9A-Fa-f]{{4}}))(?:(?:{HEX}:){{6}}(?:{IPV4}|{HEX}:{HEX})|(?:{HEX}(?::{HEX}){{0,6}})?::(?:(?:{HEX}:){{0,6}}(?:{IPV4}|{HEX}))?)(?![\w:])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w)",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "man": rf"(?<![\w\p{{L}}])(?:{MALE_TITLES})\.? {NAME}",
    "woman": rf"(?<![\w\p{{L}}])(?:{FEMALE_TITLES})\.? {NAME}",
    # Without a country code: 555-123-4567, or a leading 0 as in 030 1234567, 020 7946 0958 and 01 23 45 67 89.
    "local phone": r"(?<![\w+.,/-])(?:(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}|0\d{1,4}[ /-]\d{5,8}|0\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}|0\d(?:[ .-]\d{2}){4}|0\d{9,10})(?![\w-]|[.,]\d)",
}
ANY = "|".join(KINDS.values())
TITLED = rf"^(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}"
# Of a titled name: all but the title, the last name, the first name.
NAME_PARTS = [r"^\S+ (.+)$", r"([^ -]+)$", r"^\S+ ([^ -]+)"]
# Given names by gender and script, and endings that make up surnames.
NAMES = {
    ("man", False): ["Adam", "Boris", "Carl", "David", "Emil", "Felix", "Georg", "Hugo"],
    ("woman", False): ["Anna", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Helen"],
    ("man", True): ["Антон", "Борис", "Виктор", "Денис", "Егор", "Иван", "Олег", "Павел"],
    ("woman", True): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}
SURNAME_PARTS = {False: ["ber", "dan", "fel", "gar", "hol", "lin", "mar", "nor", "ros", "sten", "tor", "wal", "ven", "kar", "del", "ric"], True: ["бор", "вал", "гор", "дар", "кар", "лин", "мор", "нор", "рос", "сад", "тор", "фил", "хол", "чер", "шум", "яр"]}
MAX_DRAWS = 50


def kind_of(entity: Column) -> Column:
    kind = F.when(entity.rlike(f"^(?:{KINDS['email']})$"), "email")
    for name, pattern in list(KINDS.items())[1:]:
        kind = kind.when(entity.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("card")


def identity(entity: Column) -> Column:
    """What all spellings of an entity share: letters and digits in lower case, and dots and @ where they tell entities apart."""
    bare = F.regexp_replace(F.lower(entity), r"[\s()+-]", "")
    name = F.when(entity.rlike(TITLED), F.regexp_replace(F.lower(entity), r"^\S+ ", ""))
    return name.when(entity.rlike(f"^(?:{KINDS['local phone']})$"), F.regexp_replace(entity, r"\D", "")).otherwise(bare)


def _draw(key: str, who: Column, draw: Column, place: Column, most: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(key), who, draw, place), F.lit(most)).cast("int")


def surrogate(entity: Column, kind: Column, who: Column, draw: Column, key: str) -> Column:
    """The ``draw``-th surrogate of an entity: letters become letters and digits digits, all else stays.

    The last part of a mail domain, the country code of a phone number or IBAN and a leading 0 or 1 of other phone numbers stay too. A title stays before a name.
    """
    kept_end = F.when(kind == "email", F.regexp_extract(entity, r"\.[A-Za-z]+$", 0)).otherwise("")
    kept_start = F.when(kind == "phone", F.regexp_extract(entity, r"^\+\d", 0)).when(kind == "local phone", F.regexp_extract(entity, "^[01]", 0)).when(kind == "iban", F.substring(entity, 1, 2)).otherwise("")
    middle = F.substring(entity, F.length(kept_start) + 1, F.length(entity) - F.length(kept_start) - F.length(kept_end))

    def swap(state: Column, c: Column) -> Column:
        n = state["n"]
        letter = F.substring(F.lit(LETTERS), _draw(key, who, draw, n, 26) + 1, F.lit(1))
        hexadecimal = F.substring(F.lit("0123456789abcdef"), _draw(key, who, draw, n, 16) + 1, F.lit(1))
        new = (
            F.when((kind == "secret") & c.rlike("[A-Z]") | (kind == "secret") & entity.rlike("[A-Z]"), F.upper(hexadecimal)).when(kind == "secret", hexadecimal)
            .when(c.rlike("[0-9]"), _draw(key, who, draw, n, 10).cast("string")).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)
        )
        return F.struct(F.concat(state["out"], new).alias("out"), (n + c.rlike("[A-Za-z0-9]").cast("int")).alias("n"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("n"))
    # Short addresses and names run out, so every further draw adds letters.
    longer = lambda first, extra: F.concat(*(F.when(draw >= k, extra(k)).otherwise("") for k in range(first, first + 6)))
    kept_start = F.concat(kept_start, F.when(kind == "email", longer(2, lambda k: F.substring(F.lit(LETTERS), _draw(key, who, draw, F.lit(-k), 26) + 1, F.lit(1)))).otherwise(""))
    formatted = F.concat(kept_start, F.aggregate(F.split(middle, ""), start, swap, lambda s: s["out"]), kept_end)
    address = F.concat_ws(".", *((_draw(key, who, draw, F.lit(k), 254) + 1).cast("string") for k in range(4)))
    long_address = F.concat_ws(":", *(F.lpad(F.lower(F.hex(_draw(key, who, draw, F.lit(k), 1 << 16))), 4, "0") for k in range(8)))
    person = None
    pick = lambda names, k: F.get(F.array(*map(F.lit, names)), _draw(key, who, draw, F.lit(k), len(names)))
    for (gender, cyrillic), given in NAMES.items():
        parts = SURNAME_PARTS[cyrillic]
        surname = F.initcap(F.concat(pick(parts, 1), pick(parts, 2), pick(parts, 3), longer(1, lambda k: pick(parts, 3 + k))))
        # A lone surname stays one.
        name = F.concat(F.regexp_extract(entity, r"^\S+ ", 0), F.when(entity.rlike(r"^\S+ \S+[ -]"), F.concat(pick(given, 0), F.lit(" "))).otherwise(""), surname)
        fits = (kind == gender) & (entity.rlike(r"\p{IsCyrillic}") == cyrillic)
        person = F.when(fits, name) if person is None else person.when(fits, name)
    return person.when(kind == "ip", address).when(kind == "ipv6", long_address).otherwise(formatted)


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """``who, draw`` of the entities whose first surrogate is not theirs alone.

    ``entities`` has ``who, kind, entity``, once for each ``who``. The smallest ``who`` keeps a contested surrogate. A surrogate that is a
    real entity of the corpus is drawn again too.
    """
    new = identity(surrogate(F.col("entity"), F.col("kind"), F.col("who"), F.col("draw"), key))
    table = reliable_checkpoint(entities.withColumn("draw", F.lit(0)).withColumn("new", new))
    for _ in range(MAX_DRAWS):
        owners = table.groupBy("new").agg(F.min(F.struct("draw", "who")).alias("first"), F.count("*").alias("n"))
        twice = table.join(owners.where("n > 1"), "new").where(F.col("who") != F.col("first.who")).select("who")
        real = table.join(table.select(F.col("who").alias("new")), "new", "left_semi").select("who")
        clash = reliable_checkpoint(twice.union(real).distinct().withColumn("again", F.lit(1)))
        if clash.isEmpty():
            return table.where("draw > 0").select("who", "draw")
        table = table.join(clash, "who", "left").withColumn("draw", F.col("draw") + F.coalesce("again", F.lit(0))).drop("again")
        table = reliable_checkpoint(table.withColumn("new", new))
    raise RuntimeError(f"surrogates still collide after {MAX_DRAWS} draws; there are too many entities of one format")


def _people(pairs: Column) -> Column:
    return F.filter(pairs, lambda e: e["found"].rlike(TITLED))


def same_person(pairs: Column, people: Column) -> Column:
    """The surrogates of a text, where a title with a last name alone follows the full name that the text has for it."""
    last, man = lambda x: F.regexp_extract(x, NAME_PARTS[1], 1), lambda x: x.rlike(f"^(?:{MALE_TITLES})\\.? ")

    def settled(e: Column) -> Column:
        fits = lambda p: p["found"].rlike(r"^\S+ [^ -]+[ -]") & (last(p["found"]) == last(e["found"])) & (man(p["found"]) == man(e["found"]))
        full = F.when(e["found"].rlike(TITLED) & ~e["found"].rlike(r"^\S+ [^ -]+[ -]"), last(F.get(F.filter(people, fits), F.lit(0))["new"]))
        return F.coalesce(F.concat(F.regexp_extract(e["found"], r"^\S+ ", 0), full), e["new"])

    return F.transform(pairs, settled)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: ``doc_id, text, n_replaced`` with mail and IP addresses, phone, card and account numbers, secrets and titled names replaced.

    Where a text has a name with a title, its other mentions of that name, or of a part of it, are replaced alike. All other text stays as it is. A null text stays null. Rows without an id, and repeated rows, are treated each.
    """
    text = F.col(text_col)
    # Draws are looked up by a hash of the text, as rows may lack an id.
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("of_text"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
    entities = rows.select(F.explode("found").alias("entity")).groupBy("entity").agg(F.count("*").alias("n"))
    entities = entities.select("entity", kind_of(F.col("entity")).alias("kind"), identity(F.col("entity")).alias("who")).groupBy("who").agg(F.min(F.struct("kind", "entity")).alias("e")).select("who", "e.*")
    again = reliable_checkpoint(redrawn(entities, key))
    # Few entities collide. Where any does, its texts get the number of its draw.
    mine = rows.select("of_text", F.explode(F.array_distinct(F.transform("found", identity))).alias("who")).join(broadcast_if_small(again), "who")
    draws = reliable_checkpoint(mine.distinct().groupBy("of_text").agg(F.map_from_entries(F.collect_list(F.struct("who", "draw"))).alias("draws")))
    rows = rows.join(broadcast_if_small(draws), "of_text", "left")

    def replaced(entity: Column) -> Column:
        who = identity(entity)
        return surrogate(entity, kind_of(entity), who, F.coalesce(F.element_at("draws", who), F.lit(0)), key)

    rows = rows.select("doc_id", "text", "found", F.transform("found", replaced).alias("new"))
    rows = rows.withColumn("people", _people(F.arrays_zip("found", "new")))
    rows = rows.withColumn("new", F.when(F.size("people") > 1, same_person(F.arrays_zip("found", "new"), F.col("people"))).otherwise(F.col("new")))
    # Whole names come before parts of names.
    part = lambda x: lambda e: F.struct(F.regexp_extract(e["found"], x, 1).alias("was"), F.regexp_extract(e["new"], x, 1).alias("now"))
    parts = lambda people: F.concat(*(F.transform(people, part(x)) for x in NAME_PARTS))
    rows = rows.withColumn("names", F.when(F.size("people") > 0, parts(_people(F.arrays_zip("found", "new")))))
    rows = rows.withColumn("mention", F.concat(F.lit(r"(?<![\w\p{L}])(?:"), F.array_join(F.col("names.was"), "|"), F.lit(r")(?![\w\p{L}])")))
    # Most texts have nothing to replace, so they aren't searched a second time.
    rows = rows.withColumn("between", F.when(F.size("found") > 0, F.split("text", ANY, -1)))
    mentions = lambda piece: F.regexp_extract_all(piece, F.col("mention"), F.lit(0))
    renamed = lambda name: F.get(F.filter("names", lambda e: e["was"] == name), F.lit(0))["now"]
    joined = lambda outside, inside: F.array_join(F.zip_with(outside, inside, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    between = F.when(F.col("names").isNull(), F.col("between")).otherwise(F.transform("between", lambda x: joined(F.split(x, F.col("mention"), -1), F.transform(mentions(x), renamed))))
    more = F.when(F.col("names").isNotNull(), F.aggregate("between", F.lit(0), lambda n, x: n + F.size(mentions(x)))).otherwise(0)
    return rows.select("doc_id", F.when(F.size("found") > 0, joined(between, F.col("new"))).otherwise(F.col("text")).alias("text"), (F.greatest(F.size("found"), F.lit(0)) + more).alias("n_replaced"))
