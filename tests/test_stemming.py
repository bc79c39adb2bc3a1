from pyspark.sql import functions as F

from quarry.functions.stemming import porter_stem

# Examples of the published description, each carried through all steps.
PUBLISHED = """
caresses caress ponies poni ties ti caress caress cats cat feed feed agreed agre plastered plaster bled bled
motoring motor sing sing conflated conflat troubled troubl sized size hopping hop tanned tan falling fall
hissing hiss fizzed fizz failing fail filing file happy happi sky sky relational relat conditional condit
rational ration valenci valenc hesitanci hesit digitizer digit conformabli conform radicalli radic
differentli differ vileli vile analogousli analog vietnamization vietnam predication predic operator oper
feudalism feudal decisiveness decis hopefulness hope callousness callous formaliti formal sensitiviti sensit
sensibiliti sensibl triplicate triplic formative form formalize formal electriciti electr electrical electr
hopeful hope goodness good revival reviv allowance allow inference infer airliner airlin gyroscopic gyroscop
adjustable adjust defensible defens irritant irrit replacement replac adjustment adjust dependent depend
adoption adopt homologou homolog communism commun activate activ angulariti angular homologous homolog
effective effect bowdlerize bowdler probate probat rate rate cease ceas controll control roll roll
generalizations gener oscillators oscil
""".split()


def test_published_examples(spark):
    words = dict(zip(PUBLISHED[::2], PUBLISHED[1::2]))
    words |= {"as": "as", "is": "is", "naïves": "naïves", "a1s": "a1s", "": "", None: None, "syzygies": "syzygi",
              "toying": "toi", "yyying": "yyi", "dyeing": "dye", "crying": "cry", "ing": "ing", "sss": "sss"}
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    found = dict(rows.select("word", porter_stem(F.col("word"))).collect())
    assert {w: (s, words[w]) for w, s in found.items() if s != words[w]} == {}
