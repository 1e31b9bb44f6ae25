"""Brute-force reference implementations of the text computations, used to verify the distributed ones."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow.parquet as pq

from broadsheet.options import Period


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").lower())


def pieces(text: str) -> list[str]:
    parts = re.split(r"[ \t-\r]", text.lower())
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def csv_records(content: str) -> list[tuple[int, int, str, bool]]:
    """Return ``(first_line, n_lines, text, is_valid)`` for each non-empty record, by trying every range of lines."""
    field = r"""(?:"(?:[^"]|"")*+"|[^",\r\n]*+)"""
    lines, records, start = content.removesuffix("\n").split("\n"), [], 1
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]).removesuffix("\r")
            for end in range(start + 1, len(lines) + 1)
        )
        valid_text = next(
            (
                candidate
                for candidate in candidates
                if re.fullmatch(f"{field}(?:,{field})*", candidate)
            ),
            None,
        )
        text = lines[start].removesuffix("\r") if valid_text is None else valid_text
        records.append((start + 1, text.count("\n") + 1, text, valid_text is not None))
        start += records[-1][1]
    return [record for record in records if record[2]]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def articles(data_dir: str, period: Period | None = None) -> list[dict]:
    raw_rows = table(data_dir, "articles")
    rows = [
        {
            **row,
            "published_date": row["published_date"] and row["published_date"].date(),
        }
        for row in raw_rows
    ]
    return filter_by_period(rows, period) if period else rows


def filter_by_period(rows: list[dict], period: Period) -> list[dict]:
    return [
        row
        for row in rows
        if row["published_date"] and period.start <= row["published_date"] < period.end
    ]


def read_dated_articles(data_dir: str) -> list[dict]:
    rows = articles(data_dir, Period(date.min, date.max))
    return [
        {**row, "month_start": row["published_date"].replace(day=1)} for row in rows
    ]


def stop_words(data_dir: str) -> set[str]:
    return {
        row["word"].lower()
        for row in table(data_dir, "stop_words")
        if row["list_name"] == "english"
    }


class TfidfMatrix:
    """A dense TF-IDF matrix of articles, with columns sorted by term."""

    def __init__(self, rows: list[dict], stopwords: set[str], tokenize=tokens) -> None:
        self.rows = sorted(
            (row for row in rows if row["body_text"] is not None),
            key=lambda row: row["id"],
        )
        counts = [
            Counter(
                word for word in tokenize(row["body_text"]) if word not in stopwords
            )
            for row in self.rows
        ]
        doc_freq = Counter(term for article in counts for term in article)
        self.terms = sorted(term for term, n in doc_freq.items() if n >= 2)
        self.column = {term: index for index, term in enumerate(self.terms)}
        self.counts = np.zeros((len(counts), len(self.terms)))
        for row, article in enumerate(counts):
            for term in article.keys() & self.column.keys():
                self.counts[row, self.column[term]] = article[term]
        self.idf = np.log((len(counts) + 1) / ((self.counts > 0).sum(axis=0) + 1))
        self.tfidf = self.counts * self.idf

    def holders(self, term: str) -> set[int]:
        return set(np.flatnonzero(self.counts[:, self.column[term]]))

    def cosines(self) -> np.ndarray:
        unit_vectors = self.tfidf / np.maximum(
            np.linalg.norm(self.tfidf, axis=1, keepdims=True), 1e-300
        )
        return unit_vectors @ unit_vectors.T

    def separation(self, topics: list[list[str]]) -> float:
        """Return the ratio of within-topic to cross-topic mean Jaccard similarity between words' article sets."""
        similarities = {True: [], False: []}
        words = [
            (topic_id, word, self.holders(word))
            for topic_id, topic in enumerate(topics)
            for word in topic
        ]
        for (topic_a, word_a, docs_a), (topic_b, word_b, docs_b) in combinations(
            words, 2
        ):
            if word_a != word_b:
                similarities[topic_a == topic_b].append(
                    len(docs_a & docs_b) / len(docs_a | docs_b)
                )
        return mean(similarities[True]) / mean(similarities[False])

    def gain(self, weights: np.ndarray) -> float:
        """Return the mean log-likelihood gain of each article's best topic over the corpus-wide term distribution."""
        baseline = self.tfidf.sum(axis=0) / self.tfidf.sum() + 1e-300
        return (self.tfidf @ np.log((weights + baseline) / (2 * baseline)).T).max(
            axis=1
        ).sum() / self.tfidf.sum()

    def coherence(self, words: list[str]) -> float:
        n_docs, scores = len(self.rows), []
        for docs_a, docs_b in combinations(map(self.holders, words), 2):
            n_shared = len(docs_a & docs_b)
            if n_shared in (0, n_docs):
                scores.append(1 if n_shared else -1)
            else:
                scores.append(
                    math.log(n_shared * n_docs / (len(docs_a) * len(docs_b)))
                    / math.log(n_docs / n_shared)
                )
        return mean(scores) if scores else -1


class BM25Ranker:
    """BM25 ranking over a list of articles."""

    def __init__(self, rows: list[dict]) -> None:
        self.counted = [
            (row, counts)
            for row in rows
            if (counts := Counter(tokens(row["body_text"])))
        ]
        self.doc_freq = Counter(term for _, counts in self.counted for term in counts)
        self.mean_length = mean(counts.total() for _, counts in self.counted)

    def best(self, words: list[str], period: Period, limit: int) -> list[dict]:
        hits = [
            {**row, "score": sum(self._score(word, counts) for word in set(words))}
            for row, counts in self.counted
            if row["published_date"]
            and period.start <= row["published_date"] <= period.end
            and counts.keys() & words
        ]
        return sorted(hits, key=lambda hit: (-round(hit["score"], 6), hit["id"]))[
            :limit
        ]

    def _score(self, word: str, counts: Counter) -> float:
        idf = math.log(
            1
            + (len(self.counted) - self.doc_freq[word] + 0.5)
            / (self.doc_freq[word] + 0.5)
        )
        return (
            idf
            * counts[word]
            / (counts[word] + 1.2 * (0.25 + 0.75 * counts.total() / self.mean_length))
        )
