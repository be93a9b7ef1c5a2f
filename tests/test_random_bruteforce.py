"""The seeded draws recomputed in plain Python.

A draw is the top 53 bits of a chained 64-bit xxhash of (seed, stream,
identity...), each value hashed in its binary form with the previous hash as
seed.  Recomputing it with the ``xxhash`` package checks the random-draw jobs
value by value.
"""

import struct

import numpy as np
import xxhash

from tessel.plans import matrices, polygons, students

START = 42


def draw(seed: int, stream: str, *parts) -> float:
    h = xxhash.xxh64_intdigest(struct.pack("<i", seed), seed=START)
    h = xxhash.xxh64_intdigest(stream.encode(), seed=h)
    for fmt, v in parts:
        h = xxhash.xxh64_intdigest(struct.pack(fmt, v), seed=h)
    return (h >> 11) / 2**53


def test_matrix_random_uniform(spark, sf001):
    got = matrices.matrix_random_uniform(spark, sf001, seed=42).collect()
    assert len(got) == matrices.matrix_zeros_ones(spark, sf001).count()
    for r in got:
        ident = (("<q", r["matrix_id"]), ("<q", r["i0"]), ("<q", r["i1"]))
        assert r["u"] == draw(42, "u", *ident)
        assert r["w"] == -1.0 + 2.0 * draw(42, "w", *ident)


def test_polygon_jitter(spark, sf001):
    src = {(r["shape_id"], r["frame"]): r["vertices"] for r in polygons.valid_frames(spark, sf001).collect()}
    got = polygons.polygon_jitter(spark, sf001, seed=7).collect()
    assert len(got) == len(src)
    for r in got:
        vs = src[(r["shape_id"], r["frame"])]
        moved = [
            [float(np.rint((x + (-1.0 + 2.0 * draw(7, "jitter", ("<q", r["shape_id"]), ("<q", r["frame"]),
                                                        ("<i", i), ("<i", a)))) * 100.0) / 100.0)
             for a, x in enumerate(p)]
            for i, p in enumerate(vs)
        ]
        want = moved[:-1] + [moved[0]]
        assert r["vertices"] == want


def test_student_data_plan(spark, sf001):
    options = students.PLAN_OPTIONS
    for r in students.student_data_plan(spark, sf001, seed=2024).collect():
        k = int(np.floor(draw(2024, "plan", ("<q", r["student_id"])) * len(options)))
        assert r["plan"] == options[k]
