import pytest

from broadsheet.llm import census, near_dedup, suffix_dedup, unitigs


@pytest.fixture
def tiny_blocks(monkeypatch, nothing_is_small):
    """Lower the partition size limits and disable broadcasts, so a small corpus is partitioned like a large one."""
    monkeypatch.setattr(census, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 2000)
    monkeypatch.setattr(near_dedup, "PACK_SHINGLES", 500)
    monkeypatch.setattr(unitigs, "STRETCH_BITS", 3)
