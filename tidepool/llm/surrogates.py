"""Replacing personal data by surrogates of the same kind and form.

E-mail addresses, phone numbers, card and other long numbers, IP addresses,
secret keys and names after a title are found in every text.  Each is replaced
by a keyed draw: without the key the original can't be told, with the same key
the replacement is the same everywhere, so mentions of one person stay
together.  Letters become letters of the same case, digits digits, and signs
stay, so that a number keeps its way of writing; names keep gender and script.

A name is found after a title, and from then on each of its words is replaced
wherever the same document has it, also without the title.  Family names are
drawn from the family name alone and given names from the given name and the
title's gender.  Titles, initials and particles such as "von" stay.

Different originals keep different surrogates: draws that meet, or that hit an
original in the table, are repeated for all but one of them until none do.
Repeated draws make longer surrogates, so that a free one always exists.

Only DataFrame functions are used.  A null text stays null.  Rows may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import materialize

#: Titles by the gender they tell, if any.
TITLES = {"m": ["Mr", "MR", "Mister", "Sir", "Herr", "Herrn", "HERR", "Monsieur", "monsieur", r"M(?=\.)", "Señor", "señor", "Sr", "don", "Signor", "Signore",
                r"[Гг]осподин\p{L}{0,2}", "г-н"],
          "f": ["Mrs", "MRS", "Ms", "MS", "Miss", "Madam", "Lady", "Frau", "FRAU", "Fräulein", "Madame", "madame", "Mme", "Mademoiselle", "Mlle",
                "Señora", "señora", "Sra", "Señorita", "señorita", "Srta", "doña", "Signora", r"[Гг]оспож\p{L}{1,2}", "г-жа"],
          "n": ["Mx", "Dr", "DR", "Dra", "Doctor", "Doktor", "Docteur", "Prof", "PROF", "Professor", "Professeur", "Profesor", "Rev", "Reverend",
                "Captain", "Judge", "Senator", "[Дд]октор", "[Пп]рофессор"]}
#: Given names by gender and script.
GIVEN = {"m-latin": ["Adam", "Boris", "Carlos", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar"],
         "f-latin": ["Alma", "Berta", "Clara", "Diana", "Elena", "Flora", "Greta", "Ines", "Julia", "Laura", "Marta", "Nora"],
         "n-latin": ["Alex", "Charlie", "Kim", "Noa", "Robin", "Sascha", "Toni", "Yael"],
         "m-cyrillic": ["Антон", "Борис", "Виктор", "Денис", "Егор", "Иван", "Максим", "Олег"],
         "f-cyrillic": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
         "n-cyrillic": ["Валя", "Женя", "Саша", "Шура"]}
#: Syllables of family names, and their ending, by script.
SYLLABLES = {"latin": ["ba", "do", "fe", "gu", "ka", "li", "mo", "ne", "pa", "ri", "so", "ta", "ve", "wi", "zo", "lu"],
             "cyrillic": ["ба", "до", "фе", "гу", "ка", "ли", "мо", "не", "па", "ри", "со", "та", "ве", "ви", "зо", "лу"]}
ENDINGS = {"latin": "n", "cyrillic": "нов"}

TITLED = r"(?<!\p{L})(?:(?:" + "|".join(t for ts in TITLES.values() for t in ts) + r")(?:\.\s*|\s+))++"
#: A word of a name: capitals inside, hyphens and apostrophes belong to it, a possessive s doesn't.
WORD = r"\p{Lu}(?:[\p{L}\p{M}]|-(?=\p{L})|['’](?=\p{L})(?!s(?!\p{L})))++"
NAME = TITLED + r"(?:\p{Lu}\. ?|" + WORD + r" |(?:v[ao]n(?: de[rmn]?)?|de(?: la| los)?|du|di|da|del|zu|bin|ibn) ){0,5}" + WORD
#: What case and number add to a name, and to Russian family names also gender.
INFLECTED = "(?:e?s|а|у|е|ы|ой|ом|ым|ых)"

#: Words before a phone number.
CALLED = r"(?iu:phone|call|mobil|cell|fax|tel[.:é ]|telefon|teléfono|móvil|handy|whatsapp|sms|тел[.:е ])"
#: Kinds in the order in which a match is tried, with their patterns.  Repeated groups are possessive, as Java runs out of
#: stack in others, and long runs of characters are tried from their start only.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?=[^\s@]*\.\p{L}{2})[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|sk-[0-9A-Za-z]{16,}+|A[KS]IA[0-9A-Z]{16}+"
              r"|(?:[spr]k|xox[a-z]|glpat|gh[a-z]|github_pat|hf|npm)[-_](?=[A-Za-z_-]*+[0-9])[0-9A-Za-z_-]{16,}+|AIza[0-9A-Za-z_-]{35}+)(?![0-9A-Za-z])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "phone": "(?:" + "|".join([
        r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])",
        r"\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9A-Za-z])",
        # After a trunk zero: nine to fifteen digits in groups with one kind of sign between them, or an area code in brackets or before a slash.
        r"(?<![0-9A-Za-z.,:+-])(?:" + "|".join(rf"(?=0(?:{sign}?[0-9]){{8,14}}(?![0-9]))0[0-9]{{1,5}}(?:{sign}[0-9]{{2,9}})++" for sign in (" ", "-", r"\."))
        + r"|(?:\(0[0-9]{1,5}\) ?|0[0-9]{2,5} ?/ ?)(?=(?:[ -]?[0-9]){5,10}(?![0-9]))[0-9]{2,9}(?:[ -][0-9]{1,9})*+)(?![0-9A-Za-z])",
        # Plain digits only near a word that tells a phone number.
        r"(?<![0-9A-Za-z])(?=[0-9]{7,12}(?![0-9A-Za-z]))(?<=" + CALLED + r"[^\n]{0,30})[0-9]++"]) + ")",
}
NUMBERS = ["card", "ssn", "phone"]
PATTERN = "(?:" + "|".join(KINDS.values()) + ")"
#: Every match holds one of these; texts without them need no closer look.
HINT = "[0-9@]|sk-|[A-Fa-f]{32}|" + TITLED


def _kind(found: Column) -> Column:
    *others, last = KINDS
    out = F.lit(last)
    for kind in reversed(others):
        out = F.when(found.rlike(f"^{KINDS[kind]}$"), kind).otherwise(out)
    return out


def _name_words(name: Column) -> Column:
    """(found, kind, same, tail) of the words of a name with its title, also as written in capitals.

    ``tail`` is what the surrogate of a woman's name ends with, unless the text has that ending itself.
    """
    title, words = F.regexp_extract(name, TITLED, 0), F.regexp_extract_all(F.regexp_replace(name, "^" + TITLED, ""), F.lit(WORD), F.lit(0))
    has = {g: title.rlike(r"(?<!\p{L})(?:" + "|".join(TITLES[g]) + r")(?!\p{L})") for g in "fm"}
    given = F.when(has["f"], "given-f").when(has["m"], "given-m").otherwise("given-n")

    def entity(word: Column, i: Column) -> Column:
        family = i == F.size(words) - 1
        stem = F.when(family, F.regexp_replace(word, "(?iu)(?<=[оеё]в|[иы]н)" + INFLECTED + "$", "")).otherwise(word)
        tail = F.when(family & has["f"] & (stem == word) & word.rlike(r"\p{IsCyrillic}$"), "а").otherwise("")
        spellings = F.array_distinct(F.array(stem, F.upper(stem), F.when(stem == F.upper(stem), F.initcap(F.lower(stem))).otherwise(stem)))
        return F.transform(spellings, lambda found: F.struct(found.alias("found"), F.when(family, "name").otherwise(given).alias("kind"),
                                                             F.lower(stem).alias("same"), tail.alias("tail")))

    return F.flatten(F.transform(words, entity))


def _same(found: Column, kind: Column) -> Column:
    """What mentions of one entity share: the digits of a number, other kinds in lower case, account numbers without spaces."""
    return (F.when(kind.isin(NUMBERS), F.regexp_replace(found, "[^0-9]", ""))
            .when(kind == "iban", F.lower(F.replace(found, F.lit(" "), F.lit(""))))
            .otherwise(F.lower(found)))


def _draw(bits: Column, place: Column | int, below: Column | int) -> Column:
    """A number from 0 to ``below`` - 1 from four hexadecimal digits of a hash."""
    return F.conv(F.substring(bits, place, 4), 16, 10).cast("int") % below


def _letters(same: Column, kind: Column, bits: Column) -> Column:
    """Each letter and digit replaced by one of its own class; signs stay, and so does the leading
    digit of a phone number with its country or a trunk zero and of a card, which tells the network, and an account's country."""
    kept = F.when(kind == "iban", 2).when((kind == "card") | (kind == "phone") & ((F.length(same) > 10) | same.startswith("0")), 1).otherwise(0)

    def replaced(c: Column, i: Column) -> Column:
        n = _draw(bits, (i * 3) % 120 + 1, 65536)
        return (F.when(i < kept, c).when(c.between("0", "9"), F.chr(48 + n % 10))
                .when(c.between("a", "z"), F.chr(97 + n % F.when(kind == "secret", 6).otherwise(26)))
                .when(c.rlike(r"^\p{IsCyrillic}$"), F.substring(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), n % 27 + 1, 1))
                .when(c.rlike(r"^\p{L}$"), F.chr(97 + n % 26)).otherwise(c))

    return F.array_join(F.transform(F.split(same, ""), replaced), "")


def _family(same: Column, bits: Column, attempt: Column) -> Column:
    """A family name in the script of ``same``, with a syllable more for every attempt."""
    def built(script: str) -> Column:
        syllables = F.transform(F.sequence(F.lit(0), F.least(attempt + 3, F.lit(30))),
                                lambda k: F.element_at(F.array(*map(F.lit, SYLLABLES[script])), _draw(bits, 5 + 4 * k, 16) + 1))
        return F.initcap(F.concat(F.array_join(syllables, ""), F.lit(ENDINGS[script])))

    return F.when(same.rlike(r"\p{IsCyrillic}$"), built("cyrillic")).otherwise(built("latin"))


def _given(kind: Column, same: Column, bits: Column, attempt: Column) -> Column:
    """A given name of the same gender and script, with a further one after a hyphen for every attempt."""
    group = F.concat(F.substring(kind, -1, 1), F.when(same.rlike(r"\p{IsCyrillic}$"), "-cyrillic").otherwise("-latin"))
    names = F.element_at(F.create_map(*(x for g, ns in GIVEN.items() for x in (F.lit(g), F.array(*map(F.lit, ns))))), group)
    return F.array_join(F.transform(F.sequence(F.lit(0), F.least(attempt, F.lit(30))),
                                    lambda k: F.element_at(names, _draw(bits, 1 + 4 * k, F.size(names)) + 1)), "-")


def _surrogate(kind: Column, same: Column, key: str, attempt: Column) -> Column:
    seed = F.concat_ws("\u0000", F.lit(key), kind, same, attempt.cast("string"))
    bits = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))
    # The form is kept for four attempts; then every four add a digit, and IP addresses go on in the longer form.
    more = F.floor(attempt / 4).cast("int")
    drawn = _letters(F.concat(same, F.repeat(F.lit("0"), more)), kind, bits)
    octet = [_draw(bits, 1 + 4 * k, 254) + 1 for k in range(4)]
    long_ip = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(bits, 1 + 4 * k, 4) for k in range(6)))
    return (F.when(kind == "ip", F.when(more > 0, long_ip).otherwise(F.concat_ws(".", *(o.cast("string") for o in octet))))
            .when(kind == "email", F.concat(F.substring_index(drawn, "@", 1), F.right(drawn, more), F.lit("@mail"),
                                            _draw(bits, 9, 65536).cast("string"), F.lit(".example.org")))
            .when(kind == "name", _family(same, bits, attempt))
            .when(kind.startswith("given"), _given(kind, same, bits, attempt)).otherwise(drawn))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, same, surrogate) for distinct (kind, same): no two surrogates of a kind are equal, none is an original."""
    spark = entities.sparkSession
    originals = materialize(spark, entities.select("kind", "same").distinct(), "pii-entities")
    taken = originals.select("kind", F.col("same").alias("surrogate"), F.lit(-1).alias("attempt"), F.lit(None).cast("string").alias("same"))
    open_, attempt = originals.withColumn("attempt", F.lit(0)), 0
    while True:
        drawn = open_.select("kind", "same", "attempt", _surrogate(F.col("kind"), F.col("same"), key, F.col("attempt")).alias("surrogate"))
        # The earliest owner of a surrogate keeps it: originals first, then earlier draws.
        first = Window.partitionBy("kind", F.lower("surrogate")).orderBy("attempt", "same")
        judged = materialize(spark, taken.unionByName(drawn).withColumn("place", F.row_number().over(first)), "pii-draws")
        clash = judged.where((F.col("place") > 1) & (F.col("attempt") >= 0))
        taken = judged.where((F.col("place") == 1) | (F.col("attempt") < 0)).drop("place")
        if not clash.limit(1).count():
            return taken.where("attempt >= 0").select("kind", "same", "surrogate")
        attempt += 1
        open_ = clash.select("kind", "same", F.lit(attempt).alias("attempt"))


def _dressed(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the way the mention was written: its signs between digits, its letter case."""
    def step(done: Column, c: Column) -> Column:
        digit = c.between("0", "9") | (kind == "iban") & (c != " ")
        return F.struct(F.concat(done["out"], F.when(digit, F.substring(done["left"], 1, 1)).otherwise(c)).alias("out"),
                        F.when(digit, F.substring(done["left"], 2, 64)).otherwise(done["left"]).alias("left"))

    drawn = F.when(kind == "iban", F.upper(surrogate)).otherwise(surrogate)
    digits = F.aggregate(F.split(found, ""), F.struct(F.lit("").alias("out"), drawn.alias("left")), step,
                         lambda done: F.concat(done["out"], done["left"]))
    return (F.when(kind.isin(*NUMBERS, "iban"), digits)
            .when(found == F.upper(found), F.upper(surrogate)).otherwise(surrogate))


def replace(documents: DataFrame, key: str, count: str | None = "replaced") -> DataFrame:
    """``documents`` with surrogates in ``text``, and a column named ``count``, if it isn't None: how many numbers, addresses, keys and words of names were replaced."""
    text_hash = F.xxhash64("text")
    plain = F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))), lambda found: F.struct(
        found.alias("found"), F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("same"), F.lit("").alias("tail")))
    named = F.flatten(F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(NAME), F.lit(0))), _name_words))
    mentions = materialize(
        documents.sparkSession,
        documents.where(F.col("text").rlike(HINT))
        .select(F.col("doc_id").alias("known_id"), text_hash.alias("known_hash"), F.inline(F.concat(plain, named)))
        .distinct().withColumn("kind", F.coalesce("kind", _kind(F.col("found"))))
        .withColumn("same", F.coalesce("same", _same(F.col("found"), F.col("kind")))), "pii-mentions")
    new = _dressed(F.col("found"), F.col("kind"), F.concat("surrogate", "tail"))
    of_name = F.col("kind").rlike("^(name|given)")
    # A word that is a family name here and a given name there is taken for the family name in the whole document.
    known = (mentions.join(surrogate_table(mentions, key), ["kind", "same"])
             .groupBy("known_id", "known_hash", "found").agg(F.min(F.struct((F.col("kind") != "name").alias("given"), new.alias("new")))["new"].alias("new"),
                                                             F.max(F.when(of_name, F.length("found"))).alias("letters"))
             .groupBy("known_id", "known_hash").agg(
                 F.map_from_entries(F.collect_list(F.struct("found", "new"))).alias("known"),
                 F.sort_array(F.collect_list(F.when(F.col("letters") > 0, F.struct("letters", "found"))), asc=False).getField("found").alias("names")))
    pattern = F.when(F.size("names") > 0, F.concat(F.lit(PATTERN + r"|(?<!\p{L})(?:"), F.array_join("names", "|"),
                                                   F.lit(")(?=(?iu:" + INFLECTED + r")?(?!\p{L}))"))).otherwise(PATTERN)
    text = F.col("row.text")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    filled = F.zip_with(F.split(text, pattern, -1), F.transform(found, lambda x: F.coalesce(F.element_at("known", x), x)),
                        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    here = F.col("known").isNotNull()
    # The documents' own columns travel in one, so that none can have the name of another.
    joined = documents.select(F.struct("*").alias("row")).join(
        known, F.col("row.doc_id").eqNullSafe(F.col("known_id")) & (F.xxhash64("row.text") == F.col("known_hash")), "left")
    columns = {c: F.col("row")[c] for c in documents.columns} | {"text": F.when(here, F.array_join(filled, "")).otherwise(text)}
    counted = [] if count is None else [F.when(here, F.size(found)).otherwise(0).alias(count)]
    return joined.select(*(column.alias(c) for c, column in columns.items()), *counted)
