"""Parse paginated listings into resource definitions.

A *listing* is one scan of a factory's resources of one type. A page is *valid* if its body is a
JSON object with a ``value`` array. A listing is *complete* if pages 1 to n are present and valid,
where n is the first page without a ``nextLink``. A *resource* is a ``value`` element that is an
object with the fields id, name, type, properties and etag, any of which may be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import payloads
from runledger.functions.basics import bind, alias_all, make_struct
from runledger.operators.joins import lookup
from runledger.operators.ordered import after, sort_within_groups
from runledger.operators.rows import last_per_key
from runledger.schemas import LISTING_ORDER, ELEMENT_ORDER
from runledger.session import materialize
from runledger.warehouse.tables import RESOURCE_SCHEMA

PAGE_KEY = ("listing_id", "page_no")
FACTORY_API_KEY = ("factory_name", "api_name")

# Possible outcomes of reading a listing.
COMPLETE = "complete"
TRUNCATED = "truncated"
BROKEN = "broken"

# Pagination state of a page. A missing page breaks pagination just like an invalid one.
_BREAKS, _ENDS, _CONTINUES = range(3)

_RESOURCE_STRUCT_DDL = (
    f"struct<{', '.join(f'{name}: variant' for name in RESOURCE_SCHEMA.names)}>"
)


def with_page_state(pages: DataFrame) -> DataFrame:
    """Add the ``state`` column used by :func:`check_pagination` and the ``elements`` count."""

    def summarize_page(page: Column) -> Column:
        state = (
            F.when(page["value"].isNull(), _BREAKS)
            .when(payloads.unless_null(page["nextLink"]).isNull(), _ENDS)
            .otherwise(_CONTINUES)
        )
        return make_struct(state=state, elements=F.array_size(page["value"]))

    # Cast the elements to booleans so they can be counted without being copied.
    parsed_body = payloads.parse_json_value(
        "body", "struct<value: array<boolean>, nextLink: variant>"
    )
    return pages.select(
        "*", F.inline(F.transform(F.array(parsed_body), summarize_page))
    )


def check_pagination(page_states: DataFrame) -> DataFrame:
    """Return the count of consecutive valid ``pages`` and a ``complete`` flag per listing with pages.

    Each page emits its own state plus ``_BREAKS`` placeholders for page 1 and the next page, which
    are overridden if those pages exist. Pagination stops at the lowest page whose state isn't
    ``_CONTINUES``. Two aggregations find it without collecting a listing's pages in one partition.
    """
    page_no = F.col("page_no").cast("bigint")
    candidates = [
        (page_no, F.col("state")),
        (page_no + 1, F.lit(_BREAKS)),
        (F.lit(1), F.lit(_BREAKS)),
    ]
    candidates = F.array(
        *(make_struct(page_no=page, state=state) for page, state in candidates)
    )
    stop_page = F.min(
        F.when(F.col("state") != _CONTINUES, F.struct("page_no", "state"))
    )
    is_complete = stop_page["state"] == _ENDS
    return (
        page_states.where(page_no >= 1)
        .select("listing_id", F.inline(candidates))
        .groupBy(*PAGE_KEY)
        .agg(F.max("state").alias("state"))
        .groupBy("listing_id")
        .agg(
            *alias_all(
                pages=stop_page["page_no"] - (~is_complete).cast("int"),
                complete=is_complete,
            )
        )
    )


def outcome_at_page_limit() -> Column:
    """Return the outcome of a :func:`check_pagination` row when reading stops at ``page_limit``."""
    page_count = F.col("pages")
    page_limit = F.col("page_limit")
    return (
        F.when(F.col("complete") & (page_count <= page_limit), COMPLETE)
        .when(page_count >= page_limit, TRUNCATED)
        .otherwise(BROKEN)
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by listing ID and page number."""
    return pages.dropDuplicates(list(PAGE_KEY))


def get_first_pages(pages: DataFrame, listings: DataFrame, count_col: str) -> DataFrame:
    """Return pages 1 to ``count_col`` of each listing, deduplicated, with the listing's columns."""
    joined_df = lookup(pages, listings, ["listing_id"], "inner")
    return deduplicate_pages(
        joined_df.where(F.col("page_no").between(1, F.col(count_col)))
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per ``value`` element, with 1-based ``element_no`` and resource columns.

    A malformed element has a ``reason``, its ``text`` and, if a field is missing, that field's name
    in ``member``. An invalid page produces one such row with ``element_no`` 0, so that it isn't
    mistaken for an empty page.
    """
    values = payloads.parse_json_value("body", "struct<value: array<variant>>")["value"]
    elements = F.coalesce(
        F.transform(values, _parse_element),
        F.array(_invalid_page_element(F.col("body"))),
    )
    return pages.select("*", F.inline(elements)).drop("body")


def _parse_element(element: Column, index: Column) -> Column:
    def build_row(parsed: Column) -> Column:
        missing_field = F.coalesce(
            *(F.when(parsed[name].isNull(), name) for name in RESOURCE_SCHEMA.names)
        )
        fields = {
            name: payloads.text_at(parsed[name]) for name in RESOURCE_SCHEMA.names
        }
        fields["properties"] = payloads.unless_null(parsed["properties"])
        is_object = parsed.isNotNull()
        is_malformed = missing_field.isNotNull()
        return make_struct(
            element_no=index + 1,
            reason=F.when(~is_object, "not_object").when(
                is_malformed, "missing_member"
            ),
            member=F.when(is_object, missing_field),
            text=F.when(is_malformed, F.to_json(element)),
            **fields,
        )

    return bind(element.try_cast(_RESOURCE_STRUCT_DDL), build_row)


def _invalid_page_element(body: Column) -> Column:
    reason = F.when(body.isNull() | payloads.is_invalid(body), "bad_json").otherwise(
        "no_value"
    )
    null_fields = dict.fromkeys(RESOURCE_SCHEMA.names, F.lit(None))
    return make_struct(
        element_no=F.lit(0), reason=reason, member=F.lit(None), text=body, **null_fields
    )


def is_resource() -> Column:
    """Return whether a row from :func:`flatten_pages` is a valid resource."""
    return F.col("reason").isNull()


def deduplicate_resources(
    resources: DataFrame, listing_key: Sequence[str], *cols: Column | str
) -> DataFrame:
    """Return ``cols`` from the last resource for each listing and non-null name.

    A resource edited during pagination can appear on two pages; the later one is more recent.
    ``listing_key`` names the columns that identify a listing.
    """
    key = [*listing_key, "name"]
    named_resources = resources.where(F.col("name").isNotNull()).select(
        *key, *ELEMENT_ORDER, *cols
    )
    return last_per_key(named_resources, key, ELEMENT_ORDER).drop(*ELEMENT_ORDER)


@dataclass(frozen=True)
class Listings:
    """Landed listings: ``passes`` has one row per listing and ``pages`` holds their pages.

    Pages stored with a ``state`` column aren't parsed again when checking pagination.
    """

    passes: DataFrame
    pages: DataFrame

    def of(self, *api_names: str) -> Listings:
        return replace(
            self, passes=self.passes.where(F.col("api_name").isin(*api_names))
        )

    def latest(self) -> Listings:
        """Keep only the latest listing for each factory and API, complete or not."""
        return replace(
            self, passes=last_per_key(self.passes, FACTORY_API_KEY, LISTING_ORDER)
        )

    def chains(self) -> DataFrame:
        """Return the result of :func:`check_pagination` for these listings."""
        pages = lookup(self.pages, self.passes, ["listing_id"], "left_semi")
        return check_pagination(
            pages if "state" in pages.columns else with_page_state(pages)
        )

    def _complete(self) -> DataFrame:
        complete_df = self.chains().where("complete")
        return self.passes.join(complete_df, "listing_id").select(
            *FACTORY_API_KEY, *LISTING_ORDER, "pages"
        )

    def complete(self) -> DataFrame:
        """Return every complete listing with its page count in ``pages``."""
        return materialize(self._complete())

    def latest_complete(self) -> DataFrame:
        """Return the latest complete listing per factory and API. Materialize it before joining."""
        return last_per_key(self._complete(), FACTORY_API_KEY, LISTING_ORDER)

    def successions(self) -> DataFrame:
        """Return every complete listing with the ``next`` one for its factory and API, if any."""
        next_listing = after(F.min, F.struct(*LISTING_ORDER))
        sorted_listings = sort_within_groups(
            self._complete(), FACTORY_API_KEY, LISTING_ORDER
        )
        return materialize(sorted_listings.with_totals(next=next_listing).rows)

    def elements(self, complete_listings: DataFrame) -> DataFrame:
        """Return all elements of the given complete listings, each with its listing's columns."""
        return flatten_pages(get_first_pages(self.pages, complete_listings, "pages"))

    def resources(self, complete_listings: DataFrame) -> DataFrame:
        return self.elements(complete_listings).where(is_resource())

    def definitions(self, *api_names: str) -> DataFrame:
        """Return one ``(factory_name, api_name, name, properties)`` row per current definition."""
        latest_listings = materialize(self.of(*api_names).latest_complete())
        return deduplicate_resources(
            self.resources(latest_listings), FACTORY_API_KEY, "properties"
        )
