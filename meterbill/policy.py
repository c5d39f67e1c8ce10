"""Billing policy: every list and label that decides who is charged for what."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BillingPolicy:
    """Parameters of a billing run.

    All comparisons against these values ignore case and trailing spaces.
    """

    # Day of the month on which a billing period ends and the next begins, at 00:00.
    cutover_day: int = 26
    # Display-name substrings that keep a subscription off the bill run.
    excluded_name_words: tuple[str, ...] = (
        "evaluation", "test", "preview", "tsttenant", "2delete", "guest",
    )
    # Extra display-name substrings left out of the provider-wide total only.
    total_excluded_name_words: tuple[str, ...] = ("disabled",)
    # Subscriptions that never get a bill.
    excluded_subscription_ids: tuple[str, ...] = (
        "0c7e5b2d-91a4-4f3e-8d27-6b1a9e4c0f58",
        "a94d1f60-2e8b-47c5-b3f9-1d6c8e0a7b22",
    )
    # Meters whose usage is never billed.
    excluded_meter_ids: tuple[str, ...] = (
        "9b3e6f10-4c2a-4d8e-b1f7-2a5c9e0d3b61",
        "e2d47a95-8f1b-4c36-9a0e-7d5b3c1f8e24",
        "41c8b2e7-6a9d-4f05-8e3b-0c7f2d9a5b18",
        "7f05d3c9-2b8e-4a71-bd46-e9a1c0f7b352",
    )
    # Regions priced from each price book.
    gen1_locations: tuple[str, ...] = ("stack-central",)
    gen2_locations: tuple[str, ...] = ("stack-east", "stack-north")
    # Regions that exist but belong to no price book.
    other_locations: tuple[str, ...] = ("stack-edge", "lab-west")
    # Price category -> discount multiplier column of the discounts table.
    category_columns: tuple[tuple[str, str], ...] = (
        ("Compute", "f_compute"),
        ("Storage", "f_storage"),
        ("WebApp", "f_webapp"),
        ("EventHubs", "f_eventhubs"),
        ("Database", "f_database"),
        ("IP Address", "f_ip_address"),
    )
    # Labels printed on statements and summaries.
    product_label: str = "Cloud"
    account_label: str = "Account"
    currency: str = "Rub"
    # File-name stems of the per-bill files and the monthly summary.
    detail_file_stem: str = "BillingDetails"
    statement_file_stem: str = "UsageBillInfo"
    summary_file_stem: str = "TotalCost-"
    # Largest row count of a dimension that is broadcast to every executor;
    # larger sides are joined with a shuffle (AQE splits skewed keys).
    broadcast_max_rows: int = 1_000_000

    @property
    def known_locations(self) -> tuple[str, ...]:
        return self.gen1_locations + self.gen2_locations + self.other_locations

    @classmethod
    def from_dict(cls, values: dict) -> "BillingPolicy":
        """A policy from plain values (lists become tuples); unknown keys are errors."""
        fields = set(cls.__dataclass_fields__)
        unknown = set(values) - fields
        if unknown:
            raise ValueError(f"unknown policy settings: {sorted(unknown)}")
        converted = {}
        for key, value in values.items():
            if key == "category_columns":
                converted[key] = tuple(tuple(pair) for pair in value)
            elif isinstance(value, list):
                converted[key] = tuple(value)
            else:
                converted[key] = value
        return cls(**converted)

    @classmethod
    def from_json(cls, path: str) -> "BillingPolicy":
        """A policy from a JSON file whose keys are the field names above."""
        import json

        with open(path, encoding="utf-8") as fh:
            return cls.from_dict(json.load(fh))


DEFAULT_POLICY = BillingPolicy()
