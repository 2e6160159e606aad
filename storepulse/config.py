"""Business rules and display labels, gathered in one place.

Every threshold, keyword and label the operators use lives here as a frozen
dataclass, so a deployment can swap a rule set without touching operator code.
The label values are Portuguese because they are shown to the users of the
monitoring dashboards as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DropRule:
    """Two-tier penalty for a metric that fell against the previous snapshot.

    ``change`` names the percent-change column. A change strictly below
    ``severe`` earns ``severe_points`` and an alert; otherwise a change
    strictly below ``mild`` earns ``mild_points``.
    """

    change: str
    severe: float
    severe_points: int
    mild: float
    mild_points: int
    alert: str


# Criticality score weights per metric, in alert order (severe bound, points, mild bound, points, alert text).
DEFAULT_DROP_RULES: tuple[DropRule, ...] = (
    DropRule("google_change", -25.0, 25, -10.0, 12, "Google caiu"),
    DropRule("meta_change", -25.0, 20, -10.0, 10, "Facebook caiu"),
    DropRule("group_change", -25.0, 15, -10.0, 7, "Grupos caiu"),
    DropRule("sales_change", -20.0, 25, -10.0, 12, "Vendas cairam"),
    DropRule("revenue_change", -20.0, 15, -10.0, 7, "Receita caiu"),
)


@dataclass(frozen=True)
class ScoreRules:
    drops: tuple[DropRule, ...] = DEFAULT_DROP_RULES
    red_from: float = 50.0
    yellow_from: float = 20.0
    # Alert level names: green, yellow, red.
    green: str = "verde"
    yellow: str = "amarelo"
    red: str = "vermelho"
    # A missed weekly goal forces red, lifts the score to this floor and appends this alert.
    goal_floor: float = 50.0
    goal_alert: str = "Meta semanal nao atingida"


@dataclass(frozen=True)
class FamilyRules:
    """Keyword rules that map a raw channel label to a channel family.

    Rules are tried in order on the lower-case label; the first family with a
    keyword contained in the label wins, otherwise the raw label is kept.
    """

    # Channel families and their keywords, in matching order.
    rules: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("Google", ("google",)),
        ("Meta", ("facebook", "instagram", "meta")),
        ("Grupos", ("grupo", "oferta", "group")),
    )
    google: str = "Google"
    meta: str = "Meta"
    groups: str = "Grupos"


@dataclass(frozen=True)
class Labels:
    # Store status shown in the store list, by alert level; anything else shows the default.
    status_by_level: tuple[tuple[str, str], ...] = (
        ("verde", "Ativa"),
        ("amarelo", "Atencao"),
        ("vermelho", "Alerta"),
    )
    status_default: str = "Ativa"
    # Goal verdicts of the period report: met, missed, no goal.
    verdict_met: str = "Sim"
    verdict_missed: str = "Nao"
    verdict_none: str = "Sem meta"
    # Run history statuses: complete, partial, error.
    run_complete: str = "Concluido"
    run_partial: str = "Parcial"
    run_error: str = "Erro"
    week_word: str = "Semana"
    # Row fill colours of the report sheet by level; white otherwise.
    fill_by_level: tuple[tuple[str, str], ...] = (
        ("verde", "C6EFCE"),
        ("amarelo", "FFEB9C"),
        ("vermelho", "FFC7CE"),
    )
    fill_default: str = "FFFFFF"
    dash: str = "—"
    # Digest line shown for a snapshot without alerts.
    no_alerts: str = "OK"


@dataclass(frozen=True)
class ReportCsv:
    """Layout of the two-section period CSV read by BI tools."""

    summary_header: tuple[str, ...] = (
        "Farmacia", "Gestor", "Periodo_Inicio", "Periodo_Fim",
        "Receita_BRL", "Meta_Receita_BRL", "Pct_Meta_Receita",
        "Vendas_Realizadas", "Meta_Vendas", "Atingiu_Meta",
        "Total_Atendimentos", "Score_Criticidade", "Nivel_Alerta",
    )
    channel_title: str = "--- CANAIS DE VENDAS ---"
    channel_header: tuple[str, ...] = ("Farmacia", "Canal", "Atendimentos", "Vendas", "Receita_BRL")


@dataclass(frozen=True)
class BadgeRules:
    """Keyword rules that pick the sales and contact totals among page badges."""

    sales_any: tuple[str, ...] = ("venda", "sale")
    sales_none: tuple[str, ...] = ("não", "nao")
    sales_above: int = 0
    contacts_all: tuple[str, ...] = ("total", "atendimento")
    contacts_above: int = 10


@dataclass(frozen=True)
class Settings:
    score: ScoreRules = field(default_factory=ScoreRules)
    families: FamilyRules = field(default_factory=FamilyRules)
    labels: Labels = field(default_factory=Labels)
    csv: ReportCsv = field(default_factory=ReportCsv)
    badges: BadgeRules = field(default_factory=BadgeRules)
    # Reporting instant used when a job is given no as_of and the session sets none.
    default_as_of: str = "2027-01-04 00:00:00"
    # Days covered by the store trend chart, and months by the manager history.
    trend_days: int = 56
    history_months: int = 6
    recent_weeks: int = 20
    # Width of the time buckets that split one store's history across tasks.
    bucket_days: int = 84


DEFAULT = Settings()

# Session setting that overrides the reporting instant of every job.
AS_OF_CONF = "storepulse.asOf"
