"""Test that a task lists folders without holding the full listing in memory."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from hangarcast.sources.listing import _expand_folders


def test_flat_folder_is_listed_in_bounded_batches(tmp_path):
    names = {f"flight-{number}.csv" for number in range(10_500)}
    for name in [*names, ".hidden", "_SUCCESS"]:
        (tmp_path / name).touch()
    (tmp_path / "dangling.csv").symlink_to(tmp_path / "gone")
    root_batch = pa.record_batch(
        {
            "path": [""],
            "name": [""],
            "is_folder": [True],
            "n_bytes": [0],
            "modified_ms": [0],
        }
    )
    # Stub the DataFrame so the task runs in-process and its batches can be inspected.
    stub_df = SimpleNamespace(mapInArrow=lambda func, _: func(iter([root_batch])))

    batches = list(_expand_folders(stub_df, tmp_path.as_uri(), to_the_bottom=False))
    assert sorted(pa.Table.from_batches(batches)["name"].to_pylist()) == sorted(names)
    assert max(map(len, batches)) <= 1000

    tracemalloc.start()
    try:
        assert sum(map(len, _expand_folders(stub_df, tmp_path.as_uri(), True))) == len(
            names
        )
        assert tracemalloc.get_traced_memory()[1] < 2 << 20
    finally:
        tracemalloc.stop()
