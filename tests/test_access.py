"""Tests for row-level access control. All accounts are synthetic."""

from datetime import date

import pytest

from econpulse import schemas
from econpulse.plans import accounts, scopes
from econpulse.plans.lake import article_content_lookup
from econpulse.plans.personal import (
    DashboardRequest,
    UserDashboard,
    find_user_with_most_grants,
)
from econpulse.plans.scopes_sql import ACCESSIBLE_ASSETS
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_sorted_values,
)

US, EU, IT = 1, 2, 3
X, Y = 1, 2
ALL_REGIONS = [US, EU, IT]

# One entry per user: grants as (role, company, region), visible regions and visible assets.
ACCESS_MATRIX = [
    ([("admin", None, None)], ALL_REGIONS, "abcd"),
    ([("admin", Y, None), ("general", None, IT)], ALL_REGIONS, "abcd"),
    ([("admin", None, US)], [US], "ad"),
    ([("company", X, None)], ALL_REGIONS, "ac"),
    ([("company", X, EU), ("company", X, IT)], [EU, IT], "ac"),
    ([("admin", None, US), ("company", Y, EU)], [US, EU], "ad"),
    ([("admin", None, 99), ("company", Y, None)], [], ""),
    ([("company", None, None)], ALL_REGIONS, ""),
    ([("general", X, None)], ALL_REGIONS, ""),
    ([("general", None, None), ("general", None, IT)], [IT], ""),
    ([], ALL_REGIONS, ""),
]
INACTIVE_ADMIN_ID = len(ACCESS_MATRIX)


def account(user_id: int, name: str, active: bool = True) -> tuple:
    return user_id, name, "hash", "salt", f"{user_id}@example.test", None, None, active


@pytest.fixture(scope="module")
def people(frame):
    users = [
        account(n, f"user{n}", n != INACTIVE_ADMIN_ID)
        for n in range(INACTIVE_ADMIN_ID + 1)
    ]
    grants = [
        (n, *grant)
        for n, (user_grants, _, _) in enumerate(ACCESS_MATRIX)
        for grant in user_grants
    ]
    grant_rows = [
        (n, *grant) for n, grant in enumerate([*grants, (INACTIVE_ADMIN_ID, "admin")])
    ]
    return frame(schemas.USERS, users), frame(schemas.GRANTS, grant_rows)


@pytest.fixture(scope="module")
def regions(frame):
    return frame(
        schemas.REGIONS,
        [(US, "US", "States"), (EU, "EU", "Europe"), (IT, "IT", "Italy")],
    )


def test_visible_regions(people, regions):
    expected = [
        (user, region)
        for user, (_, region_ids, _) in enumerate(ACCESS_MATRIX)
        for region in region_ids
    ]
    assert (
        collect_sorted_rows(
            scopes.get_visible_regions(*people, regions), "user_id", "region_id"
        )
        == expected
    )


def test_unscoped_none_excludes_users_without_region_grants(people, regions):
    default_df = scopes.get_visible_regions(*people, regions)
    restricted_df = scopes.get_visible_regions(*people, regions, unscoped="none")
    assert collect_sorted_rows(restricted_df) == collect_sorted_rows(
        default_df.filter("basis <> 'unscoped'")
    )


def test_region_selection_is_limited_to_visible_regions(people, regions):
    visible_df = scopes.get_visible_regions(*people, regions).filter("user_id = 4")
    selected_dfs = [
        scopes.select_regions(visible_df, name)
        for name in ("Global", "Italy", "States")
    ]
    assert [collect_sorted_values(df, "region_id") for df in selected_dfs] == [
        [EU, IT],
        [IT],
        [],
    ]


def test_visible_assets(frame, people, regions):
    asset_scopes = [("a", US, X), ("b", EU, Y), ("c", None, X), ("d", US, None)]
    valuation = None, None, date(2020, 1, 1)
    rows = [
        (n, name, "Bonds", *scope, *valuation)
        for n, (name, *scope) in enumerate(asset_scopes)
    ]
    assets_df = frame(schemas.ASSETS, rows)
    visible_df = scopes.get_visible_assets(
        *people, assets_df, regions, frame(schemas.COMPANIES)
    )
    assert collect_sorted_rows(visible_df, "user_id", "position", "asset_name") == [
        (user, position, name)
        for user, (_, _, asset_names) in enumerate(ACCESS_MATRIX)
        for position, name in enumerate(asset_names, 1)
    ]


@pytest.mark.usefixtures("like_large_tables")
def test_asset_positions_continue_across_blocks(odd):
    inputs = odd.users, odd.grants, odd.assets, odd.regions, odd.companies
    assert_matches_sql(
        scopes.get_visible_assets(*inputs, block_size=7), ACCESSIBLE_ASSETS, odd.folder
    )


def test_login_lookup(frame):
    users = [
        account(1, "reader", False),
        *map(account, (2, 3, 4), ("Reader ", "READER", "é")),
    ]
    logins_df = frame(
        "typed_name string", [("\treader ",), ("\treader ",), ("É",), ("e",), (None,)]
    )
    matched_df = accounts.get_active_users(frame(schemas.USERS, users), logins_df)
    assert collect_sorted_rows(matched_df, "typed_name", "user_id") == [
        ("\treader ", 2),
        ("É", 4),
    ]


def test_user_dashboard_matches_all_user_reports(spark, odd):
    all_regions_df = scopes.allowed_regions(spark, odd.folder)
    all_assets_df = scopes.accessible_assets(spark, odd.folder)
    restricted_df = all_regions_df.filter(
        "basis = 'grant' AND region_id = 1 AND user_id > 10"
    )
    user_id = collect_sorted_values(
        restricted_df.join(all_assets_df, "user_id"), "user_id"
    )[0]
    user_regions = set(
        collect_sorted_values(
            all_regions_df.filter(f"user_id = {user_id}"), "region_id"
        )
    )

    in_scope_id, out_of_scope_id = (
        collect_sorted_values(odd.news.filter(f"region_id = {n}"), "article_id")[-1]
        for n in (1, 99)
    )
    requested_ids = [f"00{in_scope_id}", str(in_scope_id), str(out_of_scope_id), "x"]
    dashboard = UserDashboard(
        odd,
        DashboardRequest(
            f" USER{user_id} ", page=2, page_size=3, open_articles=requested_ids
        ),
    )

    assert collect_sorted_values(dashboard.capabilities, "can_view_assets") == [True]
    assert collect_sorted_rows(dashboard.assets) == collect_sorted_rows(
        all_assets_df.filter(f"user_id = {user_id}").drop("user_id")
    )
    for section_df in (dashboard.months, dashboard.sentiment, dashboard.feed):
        assert (
            {1} <= set(collect_sorted_values(section_df, "region_id")) <= user_regions
        )
    assert collect_sorted_values(dashboard.page, "position") == [4, 5, 6]
    content_df = article_content_lookup(spark, odd.folder).filter(
        f"article_id = {in_scope_id}"
    )
    assert collect_sorted_rows(
        dashboard.opened, *content_df.columns
    ) == collect_sorted_rows(content_df)


def test_dashboard_is_empty_for_unknown_user(odd):
    dashboard = UserDashboard(odd, DashboardRequest("nobody", open_articles=["1"]))
    sections = (
        "capabilities",
        "menu",
        "months",
        "sentiment",
        "feed",
        "page",
        "opened",
        "assets",
    )
    assert all(getattr(dashboard, section).isEmpty() for section in sections)


def test_dashboard_is_empty_for_inactive_user_or_unauthorized_region(odd):
    inactive_id = collect_sorted_values(odd.users.filter("NOT is_active"), "user_id")[0]
    for request in (
        DashboardRequest(inactive_id),
        DashboardRequest(find_user_with_most_grants(odd), "Atlantis"),
    ):
        assert UserDashboard(odd, request).sections().isEmpty()
