"""Frozen parameter sets for every stage, with the documented defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DiagnosticConfig:
    """Thresholds for the placement diagnostics."""

    high_demand_quantile: float = 0.80
    low_demand_quantile: float = 0.20
    long_distance_quantile: float = 0.75
    premium_priority_max: int = 2
    low_priority_min: int = 3
    overutilized_pct: float = 85.0
    underutilized_pct: float = 20.0
    dense_location_sku_count: int = 3
    category_mix_min_exclusive: int = 2
    category_spread_zone_min: int = 3
    category_dominance_max: float = 0.60
    slow_rotation_classes: tuple[str, ...] = ("C", "D")


@dataclass(frozen=True)
class ScoringConfig:
    """Weights and cut-offs of the 0-100 opportunity scores."""

    demand_weight: float = 0.35
    distance_weight: float = 0.25
    priority_weight: float = 0.15
    slow_mover_weight: float = 0.30
    premium_zone_weight: float = 0.25
    capacity_weight: float = 0.40
    diagnostic_weight: float = 0.25
    priority_scale: float = 4.0
    high_priority_min: float = 70.0
    medium_priority_min: float = 40.0
    queue_min_score: float = 1.0


ACTION_FAR_FAST = "review_high_demand_far_sku"
ACTION_SLOW_PREMIUM = "review_slow_mover_in_premium_zone"
ACTION_ZONE_PRESSURE = "review_zone_capacity_pressure"
# Fixed order of the three actions, used to break score ties in the global rank.
ACTION_ORDER = (ACTION_FAR_FAST, ACTION_SLOW_PREMIUM, ACTION_ZONE_PRESSURE)


@dataclass(frozen=True)
class Lens:
    """One scenario lens: multipliers applied to the opportunity scores."""

    name: str
    top_n: int = 50
    score_weight: float = 1.0
    priority_weight: float = 0.0
    action_weights: tuple[tuple[str, float], ...] = ()
    entity_weights: tuple[tuple[str, float], ...] = ()


# Multipliers of the priority label, added when a lens has a priority weight.
PRIORITY_MULTIPLIERS = (("high", 1.25), ("medium", 1.0), ("low", 0.75))


def default_lenses(top_n: int = 50) -> tuple[Lens, ...]:
    """The four standard lenses: neutral, demand-led, capacity-led and balanced."""
    return (
        Lens("baseline", top_n),
        Lens(
            "demand_first",
            top_n,
            action_weights=((ACTION_FAR_FAST, 1.35),),
            entity_weights=(("sku", 1.05),),
        ),
        Lens(
            "capacity_first",
            top_n,
            action_weights=((ACTION_ZONE_PRESSURE, 1.4),),
            entity_weights=(("zone", 1.25),),
        ),
        Lens(
            "balanced_review",
            top_n,
            priority_weight=8.0,
            action_weights=tuple((a, 1.1) for a in ACTION_ORDER),
        ),
    )


@dataclass(frozen=True)
class AssignmentConfig:
    """Candidate count, slot supply and cost weights of the assignment stage."""

    candidate_count: int = 12
    max_slots_per_zone: int = 3
    min_open_share: float = 0.05
    demand_access_weight: float = 0.35
    slow_mover_access_weight: float = 0.15
    pressure_weight: float = 0.20
    opportunity_weight: float = 0.20
    scenario_weight: float = 0.10


@dataclass(frozen=True)
class ImpactConfig:
    """Travel, pick and shift parameters of the layout impact measures."""

    walking_speed_mps: float = 1.0
    pick_time_s: float = 5.0
    travel_overhead_factor: float = 1.3
    shift_seconds: float = 28_800.0
    productive_share: float = 0.80
    lines_per_order: float = 5.0
    multipliers: tuple[tuple[str, float], ...] = (
        ("optimistic", 1.15),
        ("balanced", 1.08),
        ("conservative", 1.03),
    )
    recommended: str = "balanced"
    top_orders: int = 100

    @property
    def pick_seconds_per_order(self) -> float:
        return self.pick_time_s * self.lines_per_order


@dataclass(frozen=True)
class SlottingConfig:
    """All stage parameters together, for the end-to-end run."""

    diagnostics: DiagnosticConfig = field(default_factory=DiagnosticConfig)
    scoring: ScoringConfig = field(default_factory=ScoringConfig)
    lenses: tuple[Lens, ...] = field(default_factory=default_lenses)
    assignment: AssignmentConfig = field(default_factory=AssignmentConfig)
    impact: ImpactConfig = field(default_factory=ImpactConfig)
