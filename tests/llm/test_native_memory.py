"""Off-heap memory must not accumulate while an operator materializes successive tables."""

import mmap
import sys

from lexitide.llm.linking import Stored

BLOCK_BYTES = 100_000


def count_resident_addresses(pid: int, addresses: list[int]) -> int:
    """Count the ``addresses`` in process ``pid`` whose pages are resident in memory."""
    n_resident = 0
    with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:
        for address in addresses:
            pagemap.seek(address // mmap.PAGESIZE * 8)
            n_resident += int.from_bytes(pagemap.read(8), sys.byteorder) >> 63
    return n_resident


def test_materializing_table_releases_freed_native_memory_to_os(spark):
    unsafe = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    blocks = [unsafe.allocateMemory(BLOCK_BYTES) for _ in range(2000)]
    for block in blocks:
        unsafe.copyMemory(None, blocks[0], None, block, BLOCK_BYTES)
    # Leave some blocks allocated so that fragmentation stops the allocator from trimming on its own.
    live_blocks = set(blocks[19::20])
    freed_midpoints = [
        block + BLOCK_BYTES // 2 for block in blocks if block not in live_blocks
    ]
    for block in set(blocks) - live_blocks:
        unsafe.freeMemory(block)
    try:
        assert count_resident_addresses(pid, freed_midpoints) > 0.8 * len(
            freed_midpoints
        )
        assert Stored.of(spark.range(3)).n == 3
        assert count_resident_addresses(pid, freed_midpoints) < 0.5 * len(
            freed_midpoints
        )
    finally:
        for block in live_blocks:
            unsafe.freeMemory(block)
