import tempfile

from newsweave.sources.stage_cache import TRIPLE_SCHEMA, cached_stage


def test_stage_is_built_once_and_reused(spark):
    path = tempfile.mkdtemp(prefix="stage-") + "/triples"
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1, 0, 0, "a|b", 'say "x"', "rel\nnext")], TRIPLE_SCHEMA)

    first = cached_stage(spark, path, TRIPLE_SCHEMA, build).collect()
    again = cached_stage(spark, path, TRIPLE_SCHEMA, build).collect()
    assert first == again and len(calls) == 1
    assert first[0].node_1 == "a|b" and first[0].edge == "rel\nnext"
    cached_stage(spark, path, TRIPLE_SCHEMA, build, regenerate=True)
    assert len(calls) == 2
