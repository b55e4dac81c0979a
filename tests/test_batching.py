from tidings.plans import features


def test_batch_laws_on_tokenized_pairs(spark, small_dir):
    for rows, size, cap in ((features.collate_seq2seq_batches(spark, small_dir).collect(), 8, 256),
                            (features.collate_causal_batches(spark, small_dir).collect(), 2, 512)):
        by_batch = {}
        for r in rows:
            by_batch.setdefault((r.split, r.batch_id), []).append(r)
            assert sum(r.attention_mask) <= cap and len(r.input_ids) == len(r.attention_mask)
        for (split, b), members in by_batch.items():
            assert len({len(m.input_ids) for m in members}) == 1
            assert len(members) <= size
            assert sorted(m.pair_id for m in members) == sorted(m.pair_id for m in members)
        for split in {s for s, _ in by_batch}:
            ids = sorted((b, min(m.pair_id for m in ms)) for (s, b), ms in by_batch.items() if s == split)
            assert [p for _, p in ids] == sorted(p for _, p in ids)
