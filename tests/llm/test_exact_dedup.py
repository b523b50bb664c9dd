import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from stitchplan.llm.dedup.perfect_hash import PerfectHash
from tests.llm.support import table


def reference_exact_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


def digest(number: int) -> bytes:
    return hashlib.sha256(str(number).encode()).digest()


@pytest.mark.parametrize("count", [0, 1, 2, 64, 20_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.zeros((count, 4), "u8")
    keys[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.marks.nbytes * 8 <= 4 * count + 256
