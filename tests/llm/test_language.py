import numpy as np

from canopy.llm.language import fit_languages


def test_rare_languages_are_learnt_beside_frequent_ones_and_copies(spark):
    # Made-up words stand for three languages: a frequent one, a rare one, and one that is mostly copies of a text.
    rng = np.random.default_rng(5)
    words = {"aa": ["bado", "dabo", "oba", "dodab"], "bb": ["kuli", "liku", "ukil", "kiklu"], "cc": ["zemy", "myze", "ezym", "zyzem"]}
    def text(lang):
        return " ".join(rng.choice(words[lang], 12))
    rows = [(text("aa"), "aa") for _ in range(6000)] + [(text("bb"), "bb") for _ in range(12)]
    rows += [(text("cc"), "cc") for _ in range(12)] + [("zemy zemy", "cc")] * 3000
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample=100)
    asked = ["aa", "bb", "cc"] * 5
    assert model.predict([text(lang) for lang in asked])[0] == asked
