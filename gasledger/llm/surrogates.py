"""Replacing personal data by surrogates of the same kind.

Mail addresses, phone numbers, network addresses, card, bank and social
security numbers, and names after a title are found by pattern. Each different
entity gets one surrogate for the whole corpus, derived from the entity and a
secret key, so that mentions of one person stay mentions of one person. Where a
text repeats such a name or surname without the title, it is replaced too. A
surrogate keeps the format (digits stay digits, letters keep their case and
script) and a name keeps its gender. Mail addresses move to a reserved domain.

Two entities never share a surrogate, and no surrogate is an entity of the
corpus: where the first choice collides, the entity gets another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm.text import quoted
from gasledger.session import stage

MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
             r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)",
    "network": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "bank": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "number": r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])",
    "name": rf"(?<!\w)(?:{MALE}|{FEMALE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(PATTERNS.values())
#: Texts without a digit, an at sign or a title have no entity.
HINT = rf"[0-9@]|(?:{MALE}|{FEMALE})\.? "

#: Same-script letters; a letter becomes another one of its row.
SCRIPTS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
           "àâäçéèêëíîïñóôöúûüß", "ÀÂÄÇÉÈÊËÍÎÏÑÓÔÖÚÛÜ",
           "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
           "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
#: For letters outside these rows, by the first class that has them.
OTHER_LETTERS = ((r"\p{IsHan}", "天地人山水火木金土日月星風雨雪花"), (r"\p{IsArabic}", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"),
                 (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"), (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
                 (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそ"), (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソ"),
                 (r"\p{IsDevanagari}", "कखगघचछजझटठडढतथदध"), (r"[\p{L}\p{N}]", SCRIPTS[0]))
STARTS = {"latin": ("Al", "Ber", "Cor", "Da", "El", "Fer", "Gil", "Hel", "Is", "Jor", "Kar", "Lor"),
          "cyrillic": ("Ал", "Бор", "Вер", "Да", "Ел", "Зин", "Ил", "Кар", "Лар", "Мар", "Ол", "Том")}
MIDDLES = {"latin": ("an", "ber", "den", "fil", "gor", "hal", "lin", "mon", "nes", "ron", "sel", "vin"),
           "cyrillic": ("ан", "бер", "ден", "фил", "гор", "лин", "мон", "нес", "рон", "сел", "тим", "вин")}
GIVEN_ENDS = {"latin": {"m": ("o", "er", "us"), "f": ("a", "ina", "elle")},
              "cyrillic": {"m": ("ий", "ан", "ор"), "f": ("а", "ина", "ия")}}


def _draw(digest: Column, place: Column | int, size: int) -> Column:
    """A number below ``size`` that depends on the digest and the place."""
    return F.pmod(F.xxhash64(digest, F.lit(place) if isinstance(place, int) else place), F.lit(size))


def _pick(digest: Column, place: Column | int, options: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]),
                        (_draw(digest, place, len(options)) + 1).cast("int"))


def _disguised(text: Column, digest: Column) -> Column:
    """Letters and digits replaced within their script, case and kind."""
    def letter(c: Column, i: Column) -> Column:
        out = c
        for kind, row in reversed(OTHER_LETTERS):
            others = F.replace(F.lit(row), c, F.lit(""))
            other = F.substring(others, _draw(digest, i, len(row) - 1).cast("int") + 1, F.lit(1))
            out = F.when(c.rlike(kind), other).otherwise(out)
        for row in SCRIPTS:
            other = F.substring(F.lit(row), _draw(digest, i, len(row)).cast("int") + 1, F.lit(1))
            out = F.when(F.instr(F.lit(row), c) > 0, other).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), letter), "")


def _name(entity: Column, key: str, attempt: int) -> Column:
    """Title, then a made-up name of the title's gender. The surname depends on
    the old surname alone, so the short and the full form stay related. Each
    attempt adds a syllable to it, so there are enough for any number of names."""
    title = F.regexp_extract(entity, r"^\S+ ", 0)
    names = F.split(F.regexp_replace(entity, r"^\S+ ", ""), " ")
    surname, given = F.element_at(names, -1), F.element_at(names, 1)
    female = title.rlike(rf"^(?:{FEMALE})\b")

    def made(script: str) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), surname, F.lit(attempt)), 256)
        parts = [_pick(digest, 0, STARTS[script]),
                 *[_pick(digest, i, MIDDLES[script]) for i in range(1, 4 + attempt)]]
        first = F.sha2(F.concat_ws("|", F.lit(key), given), 256)
        ends = GIVEN_ENDS[script]
        whole = F.concat(_pick(first, 0, STARTS[script]), _pick(first, 1, MIDDLES[script]),
                         F.when(female, _pick(first, 2, ends["f"])).otherwise(
                             _pick(first, 2, ends["m"])), F.lit(" "))
        return F.concat(title, F.when(F.size(names) > 1, whole).otherwise(""), *parts)

    return F.when(surname.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))


def surrogate(entity: Column, key: str, attempt: int) -> Column:
    """The ``attempt``-th choice for an entity."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), entity, F.lit(attempt)), 256)

    def is_a(kind: str) -> Column:
        return entity.rlike(f"^(?:{PATTERNS[kind]})$")

    # Short names before the at sign leave little choice; later attempts add digits.
    more = _draw(digest, -1, 1_000_000).cast("string") if attempt else F.lit("")
    mail = F.concat(_disguised(F.substring_index(entity, "@", 1), digest), more,
                    F.lit("@example.net"))
    network = F.concat_ws(".", *[(_draw(digest, i, 254) + 1).cast("string") for i in range(4)])
    country = F.regexp_extract(entity, r"^(\+\d{1,3}[ .(-]|[A-Z]{2}(?=\d))?", 0)
    rest = F.substring(entity, F.length(country) + 1, F.length(entity))
    return (F.when(is_a("mail"), mail).when(is_a("network"), network)
            .when(is_a("name"), _name(entity, key, attempt))
            .otherwise(F.concat(country, _disguised(rest, digest))))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A different surrogate for each different ``entity``.

    Of entities that draw the same surrogate one keeps it and the others draw
    again; so does one that draws an entity of the corpus.
    """
    entities = stage(entities.select("entity").distinct(), "surrogates")
    left, settled, attempt = entities, None, 0
    while True:
        drawn = left.select("entity", surrogate(F.col("entity"), key, attempt)
                            .alias("surrogate"))
        taken = entities.select(F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("surrogate"))
        chosen = stage(drawn.join(taken, "surrogate", "left_anti").groupBy("surrogate")
                       .agg(F.min("entity").alias("entity")), "surrogates")
        settled = chosen if settled is None else settled.unionByName(chosen)
        left = stage(left.join(chosen, "entity", "left_anti"), "surrogates")
        if left.isEmpty():
            return settled
        attempt += 1


def _with_untitled(known: DataFrame) -> DataFrame:
    """The surrogates of each text's entities, and those of its names without
    title: the full name and the surname, marked as ``untitled``."""
    def forms(name: str) -> list[Column]:
        whole = F.regexp_replace(name, r"^\S+ ", "")
        return [whole, F.substring_index(whole, " ", -1)]

    pairs = [F.struct(old.alias("entity"), new.alias("surrogate"))
             for old, new in zip(forms("entity"), forms("surrogate"), strict=True)]
    untitled = (known.filter(F.col("entity").rlike(f"^(?:{PATTERNS['name']})$"))
                .select("id", F.explode(F.array(*pairs)).alias("pair"))
                .select("id", "pair.entity", "pair.surrogate", F.lit(True).alias("untitled")))
    return (known.select("id", "entity", "surrogate", F.lit(False).alias("untitled"))
            .unionByName(untitled).groupBy("id", "entity")
            .agg(F.min("surrogate").alias("surrogate"), F.max("untitled").alias("untitled")))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents with surrogates in their texts, and ``n_entities`` replaced.

    Texts without personal data, NULL ones included, stay as they are and are
    not shuffled.
    """
    text = F.col("row").getField(text_col)
    found = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("row")).withColumn(
        "entities", F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
    clean = F.coalesce(F.size("entities"), F.lit(0)) <= 0
    names = [c for c in docs.columns if c != "n_entities"]

    mentions = stage(found.filter(~clean).select(
        F.col("row").getField(id_col).alias("id"),
        F.explode(F.array_distinct("entities")).alias("entity")).distinct(), "surrogates")
    chosen = stage(surrogates(mentions, key), "surrogates")
    maps = _with_untitled(mentions.join(chosen, "entity")).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("new"),
        F.array_sort(F.collect_list(F.when(F.col("untitled"), F.struct(
            (-F.length("entity")).alias("order"), F.col("entity").alias("name"))))).alias("names"))
    # Longer names come first, as the first one that fits is taken.
    pattern = F.when(F.size("names") > 0, F.concat(
        F.lit(ANY + r"|(?<![\p{L}\p{N}_])(?:"), F.array_join(F.col("names.name"), "|"),
        F.lit(r")(?![\p{L}\p{N}_])"))).otherwise(F.lit(ANY))
    parts = F.split(text, pattern, -1)
    rewritten = F.array_join(F.zip_with(parts, "entities", lambda part, entity: F.concat(
        part, F.coalesce(F.element_at("new", entity), F.lit("")))), "")
    dirty = (found.filter(~clean)
             .join(maps, F.col("row").getField(id_col).eqNullSafe(F.col("id")))
             .withColumn("entities", F.regexp_extract_all(text, pattern, F.lit(0))))
    return found.filter(clean).select(
        *[F.col("row").getField(c).alias(c) for c in names],
        F.lit(0).alias("n_entities")).unionByName(dirty.select(
            *[(rewritten if c == text_col else F.col("row").getField(c)).alias(c) for c in names],
            F.size("entities").alias("n_entities")))
