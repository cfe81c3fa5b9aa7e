"""Quality rules that compare a document with its language.

Natural prose of one language has a stable mix of character classes and of very common words. Each document's
two histograms are compared with references by Jensen-Shannon distance (base 2, from 0 to 1); menus, tables,
symbol soup, shouting and endlessly repeated phrases lie far from every reference. All work is Spark
expressions over one scan: no shuffle, no Python, and memory bounded by one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bind, read

# ASCII white space; everything between is a word.
SPACE = "[\\x20\\x09-\\x0D]+"

# Usual shares of characters in prose written in an alphabet with upper and lower case.
CHARACTER_CLASSES = {"lower": 0.795, "upper": 0.02, "space": 0.155, "punctuation": 0.022, "digit": 0.006, "other": 0.002}

# The commonest words of running text, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from or an have not",
    "fr": "de la le et les des en un du une que pour est dans qui par au pas sur avec ce il ne se",
    "de": "der die und in den von zu das mit sich des auf für ist im dem eine ein nicht als auch es an werden",
    "es": "de la que el en y los se las del por un con no una para su al es lo como más o pero",
    "it": "di e che la il un a è per in una non sono con si da le dei del nel alla più anche come",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como mas",
    "nl": "de van het een en in is dat op te zijn met voor niet aan er om ook als dan maar bij nog uit",
    "sv": "och i att det som en på är av för med till den har de inte om ett men var sig så från vi",
    "da": "og i at det er en til af på for med der de den som har ikke et var han fra men sig vi",
    "no": "og i det er på som en til å for av at med har de ikke den et var han fra men seg vi",
    "fi": "ja on ei että se oli hän joka mutta ovat myös kun niin kuin tai sen hänen ole mukaan jo vain olla sitä nyt",
    "pl": "w i na z się nie do to że jest o a jak od po za przez ale dla są tym był co jego",
    "cs": "a v se na je že o s z do i to k ve pro by jsou za ale jako po jeho od byl",
    "hu": "a az és hogy nem is egy ez volt meg csak de már el még mint ki van azt vagy ha kell lesz mert",
    "ro": "de și în a la cu să o pe că nu un din care este mai au pentru se ca sau fost lui prin",
    "hr": "i je u se na da su za od a s o nije kao što to koji ali bi iz po do sam ili",
    "tr": "ve bir bu da de için ile çok o ne gibi daha olarak kadar sonra en ama olan her var mi ya değil ki",
    "id": "yang dan di ini itu dengan untuk tidak dari dalam akan pada juga saya ke karena tersebut bisa ada mereka lebih kata tahun oleh",
    "vi": "và của là có không được một trong cho các người những với đã này khi để đến ra như về tôi cũng từ",
    "ru": "и в не на что с он как это по но к из у за от о так же для она было его а",
    "uk": "і в на не з що у та до за це як він але від про для його є й по так були цього",
    "bg": "на и да се в за е от не с са че по си това до като но ще при той има му беше",
    "el": "και το να του η της ο με που την από για είναι στο οι σε τα δεν των τον στην θα ένα τη",
}
# A text with other letters than these is written in a script or a language that has no reference.
LETTERS = "a-zà-öø-ÿßœăąćčďđęěğıłńňőřśşșťțůűźżžơưạ-ỹĩũа-яёєіїґѝά-ώϊϋΐΰ"
# Share of the first common word; the following ones fall off with their rank (Zipf's law).
TOP_WORD_SHARE = 0.055


def word_references(common_words: dict[str, str] = COMMON_WORDS) -> dict[str, list[tuple[str, float]]]:
    return {
        lang: [(w, TOP_WORD_SHARE / (rank + 1) ** 0.85) for rank, w in enumerate(words.split())]
        for lang, words in common_words.items()
    }


def jensen_shannon(pairs: list[tuple[Column, Column]]) -> Column:
    """Distance of two histograms given as (observed share, reference share) per bin."""

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    divergence = reduce(lambda a, b: a + b, [part(p, (p + q) / 2) + part(q, (p + q) / 2) for p, q in pairs]) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _word_distance(words: Column, n_words: Column, reference: Column) -> Column:
    """Distance between the shares of common words, with one bin for all other words.

    ``words`` holds only the document's common words, so each bin is a count over a short array; ``reference`` has
    a language's words and shares.
    """
    shares = reference["shares"]
    counts = F.transform(reference["names"], lambda k: F.size(F.filter(words, lambda w: w == k)) / n_words)

    def term(p: Column, q: Column) -> Column:
        return bind((p + q) / 2, lambda m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) + q * F.log2(q / m))

    def total(p: Column) -> Column:
        rest = F.greatest(F.lit(1.0) - F.aggregate(p, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
        return F.aggregate(F.zip_with(p, shares, term), term(rest, reference["other"]), lambda a, x: a + x)

    return F.sqrt(F.greatest(bind(counts, total) / 2, F.lit(0.0)))


def _repeated_window_words(words: Column) -> Column:
    """Words lying in a window of three words that occurs at least twice in the document.

    Windows are compared by 64-bit hash. Most documents repeat none, which one hash set per document shows;
    only the others sort their windows to find which positions repeat.
    """

    def positions(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def same(k: Column, j: Column) -> Column:
                return F.coalesce(F.get(s, j)["h"] == k["h"], F.lit(False))

            return F.filter(s, lambda k, j: same(k, j - 1) | same(k, j + 1))

        return F.array_sort(F.transform(bind(ordered, repeated), lambda k: k["i"]))

    def covered(at: Column) -> Column:
        def grow(a: Column, p: Column) -> Column:
            return F.struct((p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n"))

        return F.aggregate(at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), grow, lambda a: a["n"])

    def count(w: Column) -> Column:
        windows = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
        )
        return bind(
            windows,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(positions(h))),
        )

    return bind(words, count)


def divergence_rules(
    docs: DataFrame,
    *,
    max_character_distance: float = 0.2,
    max_word_distance: float = 0.36,
    min_characters: int = 200,
    min_words: int = 50,
    common_words: dict[str, str] = COMMON_WORDS,
) -> DataFrame:
    """All columns of ``docs`` in the struct ``doc``, with measures, distances and the verdict ``kept``.

    ``docs`` needs ``text``; other columns, whatever their names, pass through untouched. A NULL text counts as
    empty. A document fails the base rules with fewer than 50 words or with over half of its words in repeated
    windows. Of the rest, one is kept if it lies near the character reference and near the closest language's
    word reference. Documents below ``min_characters`` or ``min_words`` are too short for a histogram to mean
    anything, so the comparison passes them. Texts in a script without upper and lower case pass the
    comparison; texts with over 1 % letters that no language of ``COMMON_WORDS`` has are in a language
    without a reference and are judged by their characters alone. Repeated rows are judged one by one and ties need
    no rule.
    """
    references = word_references(common_words)
    known = sorted({w for ref in references.values() for w, _ in ref})
    text = F.coalesce(F.col("doc.text"), F.lit(""))

    base = (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("words", F.array_remove(F.split(text, SPACE), ""))
        .withColumn("no_lower", F.regexp_replace(text, "\\p{Ll}+", ""))
        .withColumn("dense", F.regexp_replace("no_lower", SPACE, ""))
        .withColumn("n_chars", F.length(text))
    )
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike("[^\\x20\\x09-\\x0D]"))
    measured = base.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.length("no_lower") + F.length("dense")).cast("long").alias("word_chars"),
        F.regexp_count("dense", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.filter("words", lambda w: w.isin(known)).alias("common"),
        "n_chars",
        (F.col("n_chars") - F.length("no_lower")).alias("lower_chars"),
        F.regexp_count("dense", F.lit("\\p{Lu}")).alias("upper_chars"),
        (F.length("no_lower") - F.length("dense")).alias("space_chars"),
        F.regexp_count("dense", F.lit("[.,;:!?'\"()\\-]")).alias("punctuation_chars"),
        F.regexp_count("dense", F.lit("\\p{Nd}")).alias("digit_chars"),
        F.regexp_count("dense", F.lit("\\p{L}")).alias("letters_chars"),
        F.regexp_count(text, F.lit(f"[\\p{{Ll}}&&[^{LETTERS}]]")).alias("foreign_chars"),
    )

    total = F.greatest(F.col("n_chars"), F.lit(1)).cast("double")
    seen = {c: F.col(f"{c}_chars") / total for c in CHARACTER_CLASSES if c != "other"}
    seen["other"] = F.greatest(F.lit(1.0) - reduce(lambda a, b: a + b, seen.values()), F.lit(0.0))
    character_distance = jensen_shannon([(seen[c], F.lit(q)) for c, q in CHARACTER_CLASSES.items()])

    def hits_of(lang: str) -> Column:
        names = [w for w, _ in references[lang]]
        return F.struct(F.size(F.array_intersect("met", F.array(*[F.lit(w) for w in names]))).alias("n"), F.lit(lang).alias("lang"))

    hits = [hits_of(lang) for lang in references]
    nearest = F.greatest(*hits)["lang"] if len(hits) > 1 else hits[0]["lang"]
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    by_language = F.create_map(*[
        x for lang, words in references.items() for x in (
            F.lit(lang),
            F.struct(
                F.array(*[F.lit(w) for w, _ in words]).alias("names"), F.array(*[F.lit(q) for _, q in words]).alias("shares"),
                F.lit(1.0 - sum(q for _, q in words)).alias("other"),
            ),
        )
    ])
    word_distance = bind(by_language[F.col("language")], lambda reference: _word_distance(F.col("common"), n, reference))
    enough = (F.col("n_chars") >= min_characters) & (F.col("n_words") >= min_words)
    with_case = F.col("lower_chars") + F.col("upper_chars")
    cased = with_case >= 0.5 * (F.col("lower_chars") + F.col("letters_chars"))
    referenced = cased & (100 * F.col("foreign_chars") <= with_case)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.col("character_distance") <= max_character_distance) & (F.col("word_distance") <= max_word_distance)
    return (
        measured.withColumn("met", F.array_distinct("common"))
        .withColumn("language", nearest)
        .withColumn("character_distance", F.when(cased, character_distance).otherwise(0.0))
        .withColumn("word_distance", F.when(referenced, word_distance).otherwise(0.0))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (~enough | near))
        .drop("common", "met", "n_chars", "letters_chars", "foreign_chars", *[f"{c}_chars" for c in CHARACTER_CLASSES])
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    judged = divergence_rules(read(spark, tables_dir, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc.doc_id", *names, "language", "character_distance", "word_distance")
