import numpy as np

from canopy.llm.binary_codes import near_duplicate_vectors


def test_links_are_found_among_vectors_with_a_large_common_part(spark):
    # Made-up vectors: 1,500 pairs just above the threshold, all near one direction.
    rng = np.random.default_rng(3)
    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(np.eye(64)[:1] * 0.9 + unit(rng.normal(size=(1500, 64))) * 0.436)
    side = rng.normal(size=first.shape)
    side = unit(side - (side * first).sum(axis=1, keepdims=True) * first)
    vectors = np.concatenate([first, 0.981 * first + np.sqrt(1 - 0.981 ** 2) * side])
    rows = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    linked = near_duplicate_vectors(rows).where("n_links > 0").count()
    assert linked >= 0.99 * len(vectors)
