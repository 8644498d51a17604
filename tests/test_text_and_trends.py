"""Statistics of arriving text files, and changes between periods, against plain
Python on small made-up input."""

from collections import Counter
from random import Random

import pytest

from trisketch.operators.frequency import top_changes
from trisketch.plans.streams import text_stream_statistics

# made-up lines: items, padding, other line ends, and text that is no item
FIRST = {"a.txt": b"5\n 7\t\r\n5\r+9\n\nnot a number\n-4\n300\n", "b.txt": b"7\n7\n12.0\n99999999999999999999\n200\n"}
SECOND = {"c.txt": b"9\n9\n9\n5", "d.txt": b""}


def expected(files, seed, width=16):
    items = []
    for data in files.values():
        for line in data.replace(b"\r\n", b"\n").replace(b"\r", b"\n").split(b"\n"):
            line = line.strip(b" \t")
            if line.lstrip(b"+-").isdigit() and abs(int(line)) < 2**63:
                items.append(int(line))
    freqs = Counter(x for x in items if 5 <= x <= 200)
    n = sum(freqs.values())
    rng = Random(seed)
    draws = [(rng.randrange(1, 8191), rng.randrange(8191), rng.randrange(1, 8191), rng.randrange(8191)) for _ in range(5)]

    def parts(x, d):
        return (d[0] * x + d[1]) % 8191 % width, 1 if (d[2] * x + d[3]) % 8191 % 2 else -1

    cells = [Counter() for _ in draws]
    for x, f in freqs.items():
        for c, d in zip(cells, draws):
            bucket, sign = parts(x, d)
            c[bucket] += sign * f
    errors = []
    for x, f in sorted(freqs.items(), key=lambda r: (-r[1], r[0]))[:10]:
        est = sorted(parts(x, d)[1] * c[parts(x, d)[0]] for c, d in zip(cells, draws))[2]
        errors.append(abs(f - est) / f)
    f2 = sorted(sum(v * v for v in c.values()) for c in cells)[2]
    return len(items), n, len(freqs), sum(f * f for f in freqs.values()) / n**2, draws, f2 / n**2, sum(errors) / len(errors)


def test_new_files_count_once(spark, tmp_path):
    folder, out = tmp_path / "lines", str(tmp_path / "out")
    folder.mkdir()
    seen = {}
    for arriving in (FIRST, SECOND, {}):
        for name, data in arriving.items():
            (folder / name).write_bytes(data)
        seen |= arriving
        row = text_stream_statistics(spark, str(folder), out, seed=7, width=16).first()
        n_items, n_range, n_distinct, f2, draws, f2_estimate, error = expected(seen, 7)
        assert (row.n_items, row.n_range, row.n_distinct) == (n_items, n_range, n_distinct)
        assert [tuple(d) for d in row.draws] == draws
        assert (row.f2, row.f2_estimate, row.avg_rel_error) == (pytest.approx(f2), pytest.approx(f2_estimate), pytest.approx(error))
    quarantine = spark.read.parquet(f"{out}/tables/quarantine")
    assert Counter(r.reason for r in quarantine.collect()) == {"blank": 1, "not_integer": 3}
    assert {r.item for r in spark.read.parquet(f"{out}/tables/counts").collect()} == {5, 7, 9, 200}


def test_no_lines_give_null_ratios(spark, tmp_path):
    row = text_stream_statistics(spark, str(tmp_path), str(tmp_path / "out"), seed=1).first()
    assert (row.n_items, row.n_range, row.n_distinct, row.f2, row.f2_estimate, row.avg_rel_error) == (0, 0, 0, None, None, None)


def test_changes_count_absent_items_and_need_neighbouring_periods(spark):
    counts = [(0, 5, 3), (0, 6, 2), (1, 6, 2), (1, 7, 4), (1, 7, 1), (3, 5, 9), (4, 8, 1)]
    found = top_changes(spark.createDataFrame(counts, "period bigint, item bigint, freq bigint"), spark.createDataFrame([(p,) for p in (0, 1, 3, 4, 5, 5)], "period bigint"), 2)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 7, 0, 5), (1, 2, 5, 3, 0), (4, 1, 5, 9, 0), (4, 2, 8, 0, 1), (5, 1, 8, 1, 0)]
