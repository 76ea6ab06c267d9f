import pytest

from opsanalytics.operators.textsearch import join_substring, words


@pytest.mark.parametrize("max_patterns", [100, 0])
def test_substrings_match_a_plain_search(spark, max_patterns):
    texts = ["", None, "abc", "xabcx abc", "the svc-report account", "SVC-REPORT", "a\nb", "日本語テキスト", "aaaaaa", "abc", "%_\\"]
    patterns = ["abc", "svc-report", "svc-", "report account", "a", "\nb", "本語", "aaaa", "", None, "absent", "語テキスト", "%_", "abc"]
    left = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    right = spark.createDataFrame(list(enumerate(patterns)), "no int, pattern string")
    got = join_substring(left, right, "text", "pattern", max_patterns)
    assert got.columns == ["id", "text", "no", "pattern"]
    expected = [(i, t, n, p) for i, t in enumerate(texts) for n, p in enumerate(patterns) if t and p and p in t]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert join_substring(left, right.filter("pattern = ''"), "text", "pattern", max_patterns).count() == 0


def test_texts_are_cut_where_no_pattern_reaches(spark):
    texts = spark.createDataFrame([('<data name="a">svc-1 </data><data name="b">søk_svc-1</data>',), ("",), (None,)], "text string")
    names = spark.createDataFrame([("svc-1",), ("named",), ("tab",), ("søk",), (None,)], "pattern string")
    got = [r[0] for r in texts.select(words("text", names, "pattern")).collect()]
    assert got == [["", "data", "name", "a", "svc-1", "b", "søk"], [""], None]
    every = spark.createDataFrame([("".join(map(chr, range(128))),)], "pattern string")
    assert texts.select(words("text", every, "pattern")).first()[0] == [texts.first()[0]]


@pytest.mark.parametrize("max_patterns", [1000, 0])
def test_long_names_that_share_their_pieces(spark, max_patterns):
    names = [f"anna-berg{i}" for i in range(120)] + ["anna-berg", "berg1", "g", "a b", "søk-日本語-konto-long"]
    lines = [f"<user>x{n}y</user><user>{n[1:]}</user>" for n in names] + ["anna-berg1 anna-berg11", "a  b", "søk-日本語-konto-lon"]
    left, right = (spark.createDataFrame([(x,) for x in rows], f"{c} string") for rows, c in ((lines, "text"), (names, "pattern")))
    got = join_substring(left, right, "text", "pattern", max_patterns).collect()
    assert sorted(map(tuple, got)) == sorted((t, n) for t in lines for n in names if n in t)
