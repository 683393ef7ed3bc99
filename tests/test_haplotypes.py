"""Pair-HMM scores against a plain forward pass, and alleles judged jointly; all reads are made up."""

import math
import random

from strandline.operators import haplotypes as H
from strandline.sources.tables import SCHEMAS


def forward(read, qual, hap):
    """Sum over all alignments of a read that starts and ends anywhere in the haplotype."""
    n, (go, ge) = len(hap), (H.GAP_OPEN, H.GAP_EXTEND)
    m, i, d = [0.0] * (n + 1), [0.0] * (n + 1), [1 / n] * n + [0.0]
    for base, q in zip(read, qual):
        e = 10 ** (-max(ord(q) - 33, 1) / 10)
        new_m, new_d = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            emit = 1 - e if "N" in (base, hap[j - 1]) or base == hap[j - 1] else e / 3
            new_m[j] = emit * ((1 - 2 * go) * m[j - 1] + (1 - ge) * (i[j - 1] + d[j - 1]))
            new_d[j] = go * new_m[j - 1] + ge * new_d[j - 1]
        m, i, d = new_m, [go * a + ge * b for a, b in zip(m, i)], new_d
    return math.log10(sum(m) + sum(i))


def test_scores_equal_a_plain_forward_pass():
    rng = random.Random(4)
    text = lambda n, letters="ACGT": "".join(rng.choice(letters) for _ in range(n))
    pairs = [(text(n, "ACGTN"), text(n, "+5?I!"), text(rng.randint(1, 60))) for n in (1, 2, 15, 40, 40)]
    hap = text(80)
    pairs += [(hap[10:60], "I" * 50, hap), (hap[10:30] + hap[36:66], "I" * 50, hap), (hap[10:30] + "GATTA" + hap[30:55], "I" * 50, hap)]
    got = H.pair_hmm(*map(list, zip(*pairs)))
    assert all(math.isclose(a, forward(*p), abs_tol=1e-9) for a, p in zip(got, pairs))
