import pytest

from transferlens.llm.quality import quality

#: Made-up clean prose, one sentence a line, in scripts with marks of their own or none.
PROSE = {
    "hindi": "आज सुबह हम सब लोग नदी के किनारे घूमने गए।",
    "urdu": "آج صبح ہم سب لوگ دریا کے کنارے سیر کو گئے۔",
    "thai": "วันนี้ อากาศ ดี มาก เรา จึง ไป เดิน เล่น ที่ สวน",
    "english": "Yes! We walked along the river today, and 5% of us got wet.",
    "policy": "The town council spent most of the long evening on the question of how a privacy policy for its library could be written so that readers of every age would follow it without the help of a lawyer.",
}
#: Made-up lines of pages: notices in four languages, menus and marked-up text.
JUNK = [
    "© 2024 Example. All rights reserved.", "Tous droits réservés. Politique de confidentialité.", "Alle Rechte vorbehalten. Datenschutzerklärung.",
    "Todos los derechos reservados. Política de privacidad.", "Home | About | News | Contact", "BUY! NOW! $$$ CHEAP *** DEALS ###",
]


@pytest.mark.parametrize("name", sorted(PROSE))
def test_clean_prose_is_kept(spark, name):
    # Words are numbered, as repeated ones would fail the document.
    lines = [" ".join(f"{w}" if k % 3 else f"{w}{i}" for k, w in enumerate(PROSE[name].split(), 1)) for i in range(8)]
    lines = [line if line[-1] not in "0123456789" else line + PROSE[name][-1] for line in lines]
    row = quality(spark.createDataFrame([("\n".join(lines),)], "text string"), max_repeated=1.0).first()
    assert row.kept and row.cleaned == "\n".join(lines)


def test_junk_lines_go_whatever_their_language(spark):
    good = [PROSE["english"], PROSE["policy"]]
    row = quality(spark.createDataFrame([("\n".join([good[0], *JUNK, good[1]]),)], "text string")).first()
    assert row.cleaned == "\n".join(good)
