"""Personal data replaced by surrogates of the same kind and format.

Every entity gets one surrogate, derived from its normal form by a keyed hash: however it
is written it becomes the same, in the format of each mention, and without the key nobody
can tell what it was. A surrogate keeps what the entity's kind needs: digits stay digits,
letters keep case and script, a card number keeps its check digit's validity, an address its
valid range. Given and family names are entities of their own; titles stay, and a name
gets one that ends as names of its gender do in its script.

People are found by their titles; in the same text their names are then replaced without one too.

Two entities must not become one, nor may a surrogate be a real entity of the corpus. All
distinct entities are checked for that, and those in conflict derive another surrogate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written

# What each kind looks like. No pattern can begin inside a longer run of its characters.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+)+",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-])",
    "phone": (r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)"
              # National forms: of North America, with an area code from 0, and in pairs.
              r"|(?<![\w+.-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
              r"|(?<![\w+.-])(?=(?:[()/ -]{0,2}\d){9})(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{2,4}(?:[ -]?\d{2,4}){1,3}(?![\w-])"
              r"|(?<![\w+.-])0[1-9](?:[ .]\d{2}){4}(?![\w-])"),
    "name": r"\p{Lu}\p{Ll}+(?:[-'’]\p{Lu}\p{Ll}+)*",
}
TITLE = r"(?:(?:Mrs?|Ms|Mme|Sra?|Dr|Prof)\.?|M\.|Miss|Frau|Herrn?|Пані?)"
# A name is one of up to four words after a title, and no title itself.
EARLIER = r"\p{Lu}\p{Ll}{1,30}(?:[-'’]\p{Lu}\p{Ll}{1,30})? "
TITLED = (rf"(?=\p{{Lu}}\p{{Ll}})(?!{TITLE} )(?<=(?<![\w\p{{L}}]){TITLE} "
          rf"(?:{EARLIER}(?:{EARLIER}(?:{EARLIER})?)?)?){KINDS['name']}")
PATTERN = "|".join(f"(?:{TITLED if kind == 'name' else p})" for kind, p in KINDS.items())
# Every entity has a digit, an @ or a title; a text without any need not be searched.
SIGNS = "[@0-9]"
TITLES = ("Mr", "Ms", "Mme ", "Miss ", "Sr", "Dr", "Prof", "M. ", "Frau ", "Herr", "Пан")

# Names are put together from a consonant and a vowel for each hexadecimal digit, and an
# ending: that of women's names, then that of others.
HEX = "0123456789abcdef"
LATIN = ("bdfghjklmnprstvz", "aeioaeiouaeioaeo", "na", "n")
CYRILLIC = ("бвгдзклмнпрстфхч", "аеиоуаеиоуаеиоуі", "на", "н")
# Names that end in a or я are mostly women's. These common ones are exceptions.
WOMEN = """Abigail Agnes Alice Amy Anne Ann Ashley Betty Carmen Carol Catherine Charlotte Chloe Claire Deborah Doris
Dorothy Elizabeth Emily Esther Florence Gladys Grace Hannah Heather Helen Ingrid Irene Jane Janet Jennifer Joan Joyce
Judith Julie Karen Kathleen Kimberly Lauren Lucy Margaret Marie Marion Mary Megan Michelle Nancy Nicole Rachel Rose
Ruth Sarah Sharon Sophie Susan Zoe Любов Нінель""".split()
MEN = "Andrea Elia Ezra Joshua Luca Mustafa Nicola Ілля Кузьма Лука Микита Микола Сава Хома Никита Илья Фома".split()
# Country codes have one to three digits; their first digits tell how many. None begins with 0.
COUNTRY_CODE = r"^\+(?:[017]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
# After so many attempts a format is taken to have no free text left, and surrogates grow.
FULL_AFTER = 8


def kind_of(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _with_names(text: Column, find) -> Column:
    """``find(pattern)``, where the pattern also has the names that the text has after titles."""
    signs = text.rlike(SIGNS)
    for title in TITLES:
        signs = signs | text.contains(title)
    names = F.array_distinct(F.regexp_extract_all(text, F.lit(TITLED), 0))
    titled = F.lit(False)
    for title in TITLES:
        titled = titled | text.contains(title)
    known = F.concat(F.lit(PATTERN + r"|(?<![\w\p{L}])(?:"), F.array_join(names, "|"), F.lit(r")(?![\w\p{L}])"))
    return F.when(signs, F.when(titled & (F.size(names) > 0), find(known)).otherwise(find(F.lit(PATTERN))))


def entities_in(text: Column) -> Column:
    """The entities of a text in order, as they are written; none for a null text."""
    return F.coalesce(_with_names(text, lambda p: F.regexp_extract_all(text, p, 0)), F.array().cast("array<string>"))


def is_personal(entity: Column) -> Column:
    """Whether what looks like an entity is one: a card number has a valid check digit."""
    return ~entity.rlike(f"^(?:{KINDS['card']})$") | (_check_sum(F.regexp_replace(entity, r"\D", "")) == 0)


def _bound(f, **values: Column) -> Column:
    """``f`` of a struct of ``values``, each of which is computed once."""
    return F.element_at(F.transform(F.array(F.struct(*[v.alias(k) for k, v in values.items()])), f), 1)


def normal(entity: Column) -> Column:
    """One form for all ways to write an entity; itself an entity of the same kind."""
    def form(x: Column) -> Column:
        national = ~entity.startswith("+") & ~x["digits"].startswith("0") & (F.length(x["digits"]) == 10)
        return (F.when(x["kind"].isin("email", "secret"), F.lower(entity)).when(x["kind"] == "card", x["digits"])
                .when(x["kind"] == "phone", F.concat(F.when(national, "+1").otherwise("+"), x["digits"]))
                .otherwise(entity))
    return _bound(form, kind=kind_of(entity), digits=F.regexp_replace(entity, r"\D", ""))


def in_format(new: Column, entity: Column, form: Column) -> Column:
    """The surrogate ``new`` of an entity's normal ``form``, written as the entity is."""
    def numbered(x: Column) -> Column:
        # A national number leaves out the country code; what a surrogate has grown by comes last.
        size = F.size(x["gaps"]) - 1
        return F.concat(F.concat_ws("", F.transform(x["gaps"], lambda g, i: F.concat(g, F.when(
            i < size, F.substring(x["digits"], x["left_out"] + i + 1, F.lit(1))).otherwise("")))),
            F.substring(x["digits"], x["left_out"] + size + 1, F.length(x["digits"])))

    def written_alike(x: Column) -> Column:
        cased = F.concat_ws("", F.transform(F.split(x["new"], ""), lambda c, i: F.when(
            F.substring(entity, i + 1, F.lit(1)).rlike("[A-Z]"), F.upper(c)).otherwise(c)))
        gaps = F.split(entity, "[0-9]", -1)
        left_out = F.length(F.regexp_replace(form, r"\D", "")) - F.size(gaps) + 1
        return (F.when(x["kind"].isin("card", "phone"), _bound(
            numbered, gaps=gaps, digits=F.regexp_replace(x["new"], r"\D", ""), left_out=left_out))
            .when((x["kind"] == "secret") & entity.rlike("[A-F]"), F.upper(x["new"]))
            .when((x["kind"] == "email") & entity.rlike("[A-Z]"), cased).otherwise(x["new"]))
    return _bound(written_alike, new=new, kind=kind_of(entity))


def _name(entity: Column, digest: Column, attempt: Column) -> Column:
    """A name of four syllables, one more for every further attempt, and the ending of its gender."""
    drawn = F.sha2(digest, 256)
    feminine = entity.isin(WOMEN) | entity.rlike("[aая]$") & ~entity.isin(MEN)

    def put_together(consonants: str, vowels: str, women: str, others: str) -> Column:
        first, second = F.translate(drawn, HEX, consonants), F.translate(F.reverse(drawn), HEX, vowels)
        syllables = F.transform(F.sequence(F.lit(1), attempt + 4), lambda i: F.concat(
            F.substring(first, i, F.lit(1)), F.substring(second, i, F.lit(1))))
        return F.concat(F.concat_ws("", syllables), F.when(feminine, women).otherwise(others))
    return F.initcap(F.when(entity.rlike(r"\p{IsCyrillic}$"), put_together(*CYRILLIC)).otherwise(put_together(*LATIN)))


def _same_shape(text: Column, digest: Column, fixed: Column) -> Column:
    """``text`` with letters and digits after the first ``fixed`` characters replaced alike."""
    def turn(c: Column, i: Column) -> Column:
        n = F.conv(F.substring(F.sha2(F.concat(digest, i.cast("string")), 256), 1, 6), 16, 10).cast("int")
        return (F.when(i < fixed, c)
                .when(c.rlike("[0-9]"), (n % 10).cast("string"))
                .when(c.rlike("[a-z]"), F.char(n % 26 + 97))
                .when(c.rlike("[A-Z]"), F.char(n % 26 + 65))
                .when(c.rlike(r"\p{L}"), F.substring(F.lit("абвгдежзиклмнопрстуфхцчшюя"), n % 26 + 1, F.lit(1)))
                .otherwise(c))
    return F.concat_ws("", F.transform(F.split(text, ""), turn))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10."""
    def add(total: Column, d: Column) -> Column:
        twice = d["n"].cast("int") * F.when(d["i"] % 2 == 1, 2).otherwise(1)
        return total + twice - F.when(twice > 9, 9).otherwise(0)
    numbered = F.transform(F.split(F.reverse(digits), ""), lambda n, i: F.struct(n.alias("n"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), add) % 10


def surrogate(entity: Column, key: str, attempt: Column | int = 0) -> Column:
    """What replaces an entity in normal form; another text for every ``attempt``."""
    attempt = attempt if isinstance(attempt, Column) else F.lit(attempt)
    kind = kind_of(entity)
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, attempt.cast("string"), entity, F.lit(key)), 256)
    shaped = _same_shape(entity, digest, F.when(kind == "phone", F.length(F.regexp_extract(entity, COUNTRY_CODE, 0)))
                         .when(kind == "card", 1).otherwise(0))
    more = F.substring(F.translate(F.sha2(digest, 256), "abcdef", "012345"), F.lit(1),
                       F.greatest(attempt - FULL_AFTER, F.lit(0)))
    # The last digit is moved by what the check sums differ.
    digits = F.regexp_replace(shaped, r"\D", "")
    difference = _check_sum(F.regexp_replace(entity, r"\D", "")) - _check_sum(digits)
    last = (F.right(shaped, F.lit(1)).cast("int") + difference + 10) % 10
    card = F.concat(F.regexp_replace(shaped, r"\d$", ""), last.cast("string"))
    octets = F.concat_ws(".", *[(F.conv(F.substring(digest, 1 + 4 * k, 4), 16, 10).cast("int") % 223 + 1)
                                .cast("string") for k in range(4)])
    digests = F.transform(F.sequence(F.lit(0), (F.length(entity) / 64).cast("int")),
                          lambda i: F.sha2(F.concat(digest, i.cast("string")), 256))
    hexadecimal = F.substring(F.concat_ws("", digests), F.lit(1), F.length(entity))
    top = F.regexp_extract(entity, r"\.[\w-]+$", 0)
    email = F.concat(_same_shape(F.substring_index(entity, "@", 1), digest, F.lit(0)), more, F.lit("@"),
                     _same_shape(F.regexp_extract(entity, r"@(.*)\.[\w-]+$", 1), F.reverse(digest), F.lit(0)), top)

    return (F.when(kind == "card", card).when(kind == "address", octets)
            .when(kind == "secret", hexadecimal)
            .when(kind == "email", email).when(kind == "name", _name(entity, digest, attempt))
            .otherwise(F.concat(shaped, more)))


def conflicts(entities: DataFrame, key: str) -> DataFrame:
    """Entities that need a later attempt: (``entity``, ``attempt``).

    ``entities`` holds every distinct one. Of entities with equal surrogates the first in
    order keeps it; an entity whose surrogate is itself in the corpus never does.
    """
    moved = None
    while True:
        tried = entities.withColumn("attempt", F.lit(0)) if moved is None else (
            entities.join(moved, "entity", "left").select("entity", F.coalesce("attempt", F.lit(0)).alias("attempt")))
        named = written(tried.withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))), "surrogates")
        first = (named.select("surrogate", "entity").union(entities.select("entity", F.lit("")))
                 .toDF("surrogate", "entity").groupBy("surrogate")
                 .agg(F.min("entity").alias("owner"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
        clash = named.join(first, "surrogate").filter("entity != owner").select("entity", F.col("attempt") + 1)
        if clash.isEmpty():
            return named.filter("attempt > 0").select("entity", "attempt")
        kept = named.filter("attempt > 0").select("entity", "attempt").join(clash.select("entity"), "entity", "left_anti")
        moved = written(kept.union(clash), "attempts")


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, how many were put in.

    A null text stays null with 0 replaced; texts of any length are searched whole, repeated
    rows get the same text, and an empty table stays empty. Rows and other columns stay as they are; a
    column of ``docs`` named ``n_replaced`` is replaced. Whoever knows ``key`` can tell
    which surrogate an entity gets, so it must be secret.
    """
    personal = F.filter(entities_in(F.col(text)), is_personal)
    entities = written(docs.select(F.explode(F.transform(personal, normal)).alias("entity")).distinct(), "entities")
    moved = conflicts(entities, key)
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    numbered = packed.select("row", "body", entities_in(F.col("body")).alias("entities"))
    if moved.isEmpty():
        tries = numbered.withColumn("attempts", F.lit(None).cast("map<string,int>"))
    else:
        # Only texts with an entity in conflict need to be told its attempt.
        numbered = written(numbered.withColumn("row_id", F.monotonically_increasing_id()), "numbered")
        told = (numbered.select("row_id", F.explode(F.array_distinct(F.transform("entities", normal))).alias("entity"))
                .join(moved, "entity").groupBy("row_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("attempts")))
        tries = numbered.join(told, "row_id", "left")
    forms = F.transform("entities", lambda e: F.struct(e.alias("entity"), normal(e).alias("form")))
    new = F.transform(forms, lambda x: F.when(is_personal(x["entity"]), in_format(surrogate(
        x["form"], key, F.coalesce(F.try_element_at("attempts", x["form"]), F.lit(0))), x["entity"], x["form"]))
        .otherwise(x["entity"]))
    # The parts between the entities and the surrogates take turns.
    parts = _with_names(F.col("body"), lambda p: F.split("body", p, -1))
    ready = tries.select("row", "body", "entities", F.when(F.size("entities") > 0, new).alias("new"),
                         F.when(F.size("entities") > 0, parts).alias("parts"))
    joined = F.concat_ws("", F.transform("parts", lambda p, i: F.concat(p, F.coalesce(F.get("new", i), F.lit("")))))
    body = F.when(F.size("entities") > 0, joined).otherwise(F.col("body"))
    columns = [body.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    # Given and family name are one replacement.
    is_name = F.transform("entities", lambda e: kind_of(e) == "name")
    joint = F.filter("parts", lambda p, i: (p == " ") & (i > 0) & F.get(is_name, i - 1) & F.get(is_name, i))
    return ready.select(*columns, (F.size(F.filter("entities", is_personal)) - F.when(F.size("entities") > 0, F.size(joint)).otherwise(0))
                        .alias("n_replaced"))
