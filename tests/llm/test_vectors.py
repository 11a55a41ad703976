import numpy as np
import pyarrow as pa

from feedlab.llm.vectors import _candidates, learn_codes, learn_rotation, near_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, keys string"


def test_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((60, 32))
    rows = [(i, (centres[i % 60] + draw.standard_normal(32) * draw.choice([0.05, 0.25, 0.3])).tolist(), int(i % 2), "x") for i in range(1500)]
    rows += [(1500 + k, rows[0][1], rows[0][2], "x") for k in range(40)]
    vectors = np.array([r[1] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 3]
    rows += [(2000 + k, v, 0, None) for k, v in enumerate(odd)] + [(2100, rows[0][1], None, "x")]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    counts = np.array([found[i].n_links for i in range(len(labels))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.999 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(2000, 2006), 2100])
    for i in range(len(labels)):
        assert found[i].kept == (found[i].component_id == i) and labels[found[i].component_id] == labels[i]


def test_keys_keep_their_recall_in_the_largest_groups():
    draw = np.random.default_rng(5)
    common = draw.standard_normal(64)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    vectors = unit(unit(draw.standard_normal((12_000, 64))) * 0.65 + common / np.linalg.norm(common))
    codes = learn_codes(vectors[:6000], 100_000_000)
    some = vectors[6000:]
    noise = draw.standard_normal(some.shape)
    noise = unit(noise - (noise * some).sum(axis=1, keepdims=True) * some)
    partners = 0.93 * some + np.sqrt(1 - 0.93**2) * noise
    ours, theirs = codes.bits(some), codes.bits(partners)
    found = (codes.keys(ours) == codes.keys(theirs)).any(axis=1) & ((ours != theirs).sum(axis=1) <= codes.radius)
    assert found.mean() >= 0.998


def test_each_length_is_compared_with_its_own(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.standard_normal(32).tolist(), 0, "x") for i in range(200)]
    rows += [(i, draw.standard_normal(size).tolist(), 0, "x") for size, ids in ((16, range(100, 200)), (8, range(300, 310))) for i in ids]
    rows += [(1000 + k, v, 0, "x") for k, (_, v, *_) in enumerate(rows[200:])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[1000 + k].n_links >= 1 and found[1000 + k].component_id <= i for k, (i, *_) in enumerate(rows[200:310]))


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rotation_keeps_angles():
    x = np.random.default_rng(0).standard_normal((200, 8))
    centre, rotation = learn_rotation(x)
    assert np.allclose(rotation @ rotation.T, np.eye(8)) and np.allclose(centre, x.mean(axis=0))


def test_only_close_codes_send_their_vectors():
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = learn_codes(vectors, 6000)
    packed = np.packbits(codes.bits(vectors[:100]), axis=1)
    packed[1] = packed[0]
    group = pa.table({"class_id": range(100), "block": [0] * 100, "table": [0] * 100, "first": [0] * 100, "second": [0] * 100,
                      "code": [row.tobytes() for row in packed]})
    sent = _candidates(group, codes).column("class_id").to_pylist()
    assert {0, 1} <= set(sent) and len(sent) < 40
    # what the first table showed isn't sent for the second one
    later = group.set_column(2, "table", pa.array([1] * 100))
    assert not {0, 1} & set(_candidates(later.slice(0, 2), codes).column("class_id").to_pylist())
