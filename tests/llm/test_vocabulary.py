import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tarnflow.llm import vocabulary
from tarnflow.llm.parcels import unpack
from tarnflow.llm.vocabulary import (
    END,
    UNKNOWN,
    build_vocabulary,
    split_into_blocks,
    with_token_ids,
)
from tarnflow.llm.workspace import Workspace
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.metrics import collect_operator_metrics


def test_block_words_are_not_shuffled_as_individual_rows(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 2000)) for doc_id in range(6)]
    )
    with Workspace(spark) as workspace:
        blocks_df = workspace.save(split_into_blocks(docs_df, lit(False)))
        vocab_df = workspace.save(build_vocabulary(blocks_df))
        shuffle_records = sum(
            collect_operator_metrics(
                with_token_ids(blocks_df, vocab_df), "Exchange", "shuffleRecordsWritten"
            )
        )
        assert 1000 < vocab_df.count() <= shuffle_records < vocab_df.count() + 100


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(3000), [(1, None), (None, " ")]],
    ids=["odd", "no words"],
)
def test_each_word_has_one_id_across_shards(spark, monkeypatch, rows):
    monkeypatch.setattr(vocabulary, "SHARD_WORDS", 10, raising=False)
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    training_words = {
        word
        for (doc_id, _), words in zip(rows, doc_words)
        if doc_id != 9005
        for word in words
    }
    with Workspace(spark) as workspace:
        docs_df = create_documents_df(
            spark, [(index, text) for index, (_, text) in enumerate(rows)]
        )
        is_held_out = col("doc_id").isin(
            [index for index, (doc_id, _) in enumerate(rows) if doc_id == 9005]
        )
        blocks_df = workspace.save(split_into_blocks(docs_df, is_held_out))
        tokens_by_doc = {}
        for block in with_token_ids(
            blocks_df, workspace.save(build_vocabulary(blocks_df))
        ).collect():
            tokens_by_doc |= zip(
                block.doc_ids,
                np.split(unpack(block.tokens)[0], np.cumsum(block.lengths)[:-1]),
            )
    assert [tokens_by_doc[index][-1] for index in range(len(rows))] == [END] * len(rows)
    word_id_pairs = {
        pair
        for index, words in enumerate(doc_words)
        for pair in zip(words, tokens_by_doc[index][:-1], strict=True)
    }
    assert all(
        (word in training_words) == (token_id != UNKNOWN)
        for word, token_id in word_id_pairs
    )
    assert sorted(
        token_id for word, token_id in word_id_pairs if word in training_words
    ) == list(range(END + 1, END + 1 + len(training_words)))
