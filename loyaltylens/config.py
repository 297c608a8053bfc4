"""Run dates, scoring weights and thresholds.

Every weight is a literal of the recommender's rule set; the dataclasses let a
caller change them without editing code.  ``AS_OF`` and ``RUN_TS`` pin the clock
so that ages, recency and ``generated_at`` are repeatable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

AS_OF = dt.date(2024, 2, 1)
RUN_TS = dt.datetime(2024, 2, 1, 0, 0, 0)


@dataclass(frozen=True)
class ContentWeights:
    """Points of the content-match rules (maximum total 180)."""

    category_top1: int = 30
    category_top2: int = 20
    brand_top1: int = 25
    brand_top2: int = 15
    skin: int = 20
    health: int = 15
    age_all: int = 5
    age_match: int = 15
    gender_all: int = 5
    gender_match: int = 15
    price: int = 15
    rating_high: int = 20  # avg_rating >= 4.5
    rating_good: int = 10  # avg_rating >= 4.0
    bestseller: int = 15
    trending: int = 10
    min_score: int = 40
    top_k: int = 20


@dataclass(frozen=True)
class SimilarityWeights:
    """Points for each equal profile attribute (maximum total 100)."""

    generation: int = 20
    gender: int = 15
    skin_type: int = 25
    price_sensitivity: int = 15
    membership_tier: int = 10
    health_interests: int = 15
    min_score: int = 50
    top_k: int = 100

    def attributes(self) -> list[tuple[str, int]]:
        return [
            ("generation", self.generation),
            ("gender", self.gender),
            ("skin_type", self.skin_type),
            ("price_sensitivity", self.price_sensitivity),
            ("membership_tier", self.membership_tier),
            ("health_interests", self.health_interests),
        ]


@dataclass(frozen=True)
class CollaborativeWeights:
    """Collaborative score = support x 5 + mean similarity x 0.5 + rating x 10 + flags."""

    support: str = "5"
    similarity: str = "0.5"
    rating: str = "10"
    bestseller: int = 20
    trending: int = 15
    min_buyers: int = 3
    top_k: int = 20


@dataclass(frozen=True)
class EngagementWeights:
    """Engagement score per interaction type, and segment thresholds."""

    purchase: int = 10
    view: int = 1
    review: int = 5
    high: int = 50
    medium: int = 20


@dataclass(frozen=True)
class BlendSettings:
    """Hybrid list: boost for products chosen by both recommenders, list length."""

    boost: str = "1.5"
    top_k: int = 10


CONTENT_LABEL = "Content-Based Filtering"
COLLABORATIVE_LABEL = "Collaborative Filtering"
