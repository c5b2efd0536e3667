"""Quality rules: cleans texts line by line and rejects those that lose too much.

Everything is computed inside a document's own row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlens.llm.common import words

SYMBOLS = r"[#*$%&|<>]"
#: A menu: several entries with separators between them.
NAVIGATION = r"(?: [|›»•·] [^ ]+){3}"
#: Marks that prose seldom has. A line may hold one, and another for every five words.
MARKS = r"[#*$%&|<>{}^~=_@!]"
#: What notices say, in English, French, German and Spanish.
BOILERPLATE = (
    r"(?iu)(?<!\p{L})(?:all rights reserved|privacy policy|cookie (?:policy|settings)|accept (?:all )?cookies|terms of (?:use|service)"
    r"|enable javascript|click here|subscribe to our|sign up for|share on"
    r"|tous droits réservés|politique de confidentialité|(?:accepter|gérer) (?:tous )?les cookies|conditions d['’]utilisation|activer javascript"
    r"|cliquez ici|abonnez-vous à|inscrivez-vous à|partager sur"
    r"|alle rechte vorbehalten|datenschutzerklärung|(?:alle )?cookies akzeptieren|nutzungsbedingungen|javascript aktivieren"
    r"|hier klicken|klicken sie hier|newsletter abonnieren|teilen auf"
    r"|todos los derechos reservados|política de (?:privacidad|cookies)|aceptar (?:todas )?las cookies|(?:términos|condiciones) de uso|activar javascript"
    r"|haga clic aquí|haz clic aquí|suscríbete a|compartir en)(?!\p{L})"
)
#: Such phrases make a line a notice if they are at least so large a part of it; else it is prose about them.
NOTICE_SHARE = 0.1
#: Marks that end or divide sentences, from Latin, Greek, Armenian, Arabic, Indic, Burmese, Khmer, Ethiopic, Tibetan and East Asian writing.
SENTENCE_MARKS = r"[.!?:;…·։؟؛۔।॥။។፧።༎།。！？：；]"
#: Scripts that set no mark at the end of a sentence.
UNMARKED_SCRIPTS = r"[\p{IsThai}\p{IsLao}]"


def fails(line: Column) -> Column:
    """Whether a line is a menu, a boilerplate notice, full of marks, or four words or more without a sentence mark."""
    marked = 5 * (F.regexp_count(line, F.lit(MARKS)) - 1) > F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    phrases = F.char_length(line) - F.char_length(F.regexp_replace(line, BOILERPLATE, ""))
    notice = line.rlike(BOILERPLATE) & (phrases >= NOTICE_SHARE * F.char_length(line))
    unended = ~line.rlike(SENTENCE_MARKS) & line.rlike(r"(?:[^\s]+\s+){3}[^\s]") & ~line.rlike(UNMARKED_SCRIPTS)
    return line.rlike(NAVIGATION) | marked | notice | unended


def repeated_words(n: str, grams: str, repeats: str) -> Column:
    """How many words lie in 3-word windows that occur twice or more. ``repeats`` has the sorted windows, null without repeats."""
    same = lambda i, j: F.coalesce(F.get(repeats, i)["h"] == F.get(repeats, j)["h"], F.lit(False))
    again = F.filter(F.sequence(F.lit(0), F.size(grams) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
    covered = F.flatten(F.transform(again, lambda i: F.transform(F.array(*map(F.lit, range(3))), lambda k: F.get(repeats, i)["at"] + k)))
    return F.when(F.col(repeats).isNull(), 0).otherwise(F.size(F.array_distinct(covered)))


def quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5) -> DataFrame:
    """``doc`` (all columns of ``docs`` as a struct), counts, ``base_failed``, ``kept`` and the ``cleaned`` text.

    ``word_chars``: characters in words; ``n_symbols``: marks of
    :data:`SYMBOLS`; ``n_dup_lines``: lines with a word that equal an earlier
    one; ``n_repeat_words``: words in 3-word windows that the text holds twice
    or more. Too few words, or too many repeated ones, fail a document. The
    others are cleaned of failing lines and kept if at most ``max_lost`` of
    their characters go.

    A null or empty text has no words and fails. Rows are judged one by one,
    repeated ids included. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(F.struct("*").alias("doc"), words(text).alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))
    # The arrays are columns of their own, read several times below, so that they aren't worked out anew for each element.
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    grams = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window))
    out = out.select(
        "doc", "n_symbols", "lines", F.size("words").alias("n"), F.char_length(F.array_join("words", "")).alias("word_chars"), grams.alias("grams"),
        F.filter("lines", lambda line: ~fails(line)).alias("good"), F.char_length(F.array_join("lines", "")).alias("chars"),
    )
    places = F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    out = out.withColumn("repeats", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.array_sort(places)))
    out = out.withColumn("n_repeat_words", repeated_words("n", "grams", "repeats"))
    failed = (F.col("n") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n"))
    cleaned = F.array_join("good", "\n")
    lost = F.col("chars") - F.char_length(F.array_join("good", ""))
    count = lambda c: c.cast("long")
    return out.select(
        "doc", count(F.col("n")).alias("n_words"), count(F.col("word_chars")).alias("word_chars"), count(F.col("n_symbols")).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), count(F.col("n_repeat_words")).alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (lost <= max_lost * F.col("chars"))).alias("kept"), cleaned.alias("cleaned"),
    )
