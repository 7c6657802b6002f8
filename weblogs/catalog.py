"""Field catalog of the two export logs.

Every column of the loaded tables is declared once here: which column group
the export service delivers it in, its position in the delivered file, its
stored type, and its place in the wide table.  Requests, typed group loads,
assembly and the final column order are all derived from this catalog, so a
field is never spelled out in more than one place.

Types: ``string`` (text kept as written), ``long`` (64-bit integer),
``list`` (``array<string>``), ``date`` and ``timestamp``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import types as T

SPARK_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "list": T.ArrayType(T.StringType()),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _fields(spec: str) -> list[tuple[str, str]]:
    """Parse ``name:type, name, ...``; a name without a type is a string."""
    out = []
    for item in spec.replace("\n", " ").split(","):
        item = item.strip()
        if not item:
            continue
        name, _, typ = item.partition(":")
        out.append((name.strip(), typ.strip() or "string"))
    return out


@dataclass(frozen=True)
class Group:
    """One column group of a log: key, ``date`` and its own payload fields."""

    log: str
    number: int
    title: str
    payload: tuple[tuple[str, str], ...]
    model: str | None = None  # attribution model prefix, visits groups 3 and 5-12

    @property
    def key(self) -> str:
        return LOGS[self.log].key

    @property
    def prefix(self) -> str:
        return LOGS[self.log].prefix

    @property
    def columns(self) -> list[tuple[str, str]]:
        """All columns in file order: key, date, payload."""
        return [(self.key, "string"), ("date", "date"), *self.payload]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def payload_names(self) -> list[str]:
        return [n for n, _ in self.payload]

    @property
    def request_fields(self) -> str:
        """The ``fields`` parameter of an export request for this group."""
        return ",".join(self.prefix + n for n in self.names)

    @property
    def header(self) -> str:
        """The header line a delivered part of this group starts with."""
        return "\t".join(self.prefix + n for n in self.names)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in self.columns])


@dataclass(frozen=True)
class Log:
    name: str
    key: str
    prefix: str
    groups: tuple[Group, ...] = field(default=())
    wide_order: tuple[str, ...] = field(default=())

    def group(self, number: int) -> Group:
        for g in self.groups:
            if g.number == number:
                return g
        raise KeyError(f"{self.name} has no group {number}")

    @property
    def numbers(self) -> list[int]:
        return [g.number for g in self.groups]

    @cached_property
    def types(self) -> dict[str, str]:
        out = {self.key: "string", "date": "date"}
        for g in self.groups:
            out.update(dict(g.payload))
        return out

    def owner(self, column: str) -> Group:
        """The group that delivers a payload column."""
        for g in self.groups:
            if column in g.payload_names:
                return g
        raise KeyError(f"{self.name} has no column {column}")

    def wide_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, SPARK_TYPES[self.types[n]], True) for n in self.wide_order])


# Hits: page views and events, key watchID, four groups.
HITS_GROUPS = {
    1: ("basic", """dateTime:timestamp, pageViewID:long, counterID:long, clientID, counterUserIDHash, title,
        goalsID:list, URL"""),
    2: ("traffic", """referer, UTMCampaign, UTMContent, UTMMedium, UTMSource, UTMTerm, from, hasGCLID:long, GCLID,
        lastTrafficSource, lastSearchEngineRoot, lastSearchEngine, lastAdvEngine, lastSocialNetwork,
        lastSocialNetworkProfile, recommendationSystem, messenger, browser"""),
    3: ("events", """link:long, download:long, notBounce:long, artificial:long, ecommerce, params,
        parsedParamsKey1:list, parsedParamsKey2:list, parsedParamsKey3:list, parsedParamsKey4:list,
        parsedParamsKey5:list, parsedParamsKey6:list, parsedParamsKey7:list, parsedParamsKey8:list,
        parsedParamsKey9:list, parsedParamsKey10:list, httpError, shareService, shareURL, shareTitle"""),
    4: ("device", """operatingSystem, browserMajorVersion:long, browserMinorVersion:long, browserCountry,
        browserEngine, browserEngineVersion1:long, browserEngineVersion2:long, browserEngineVersion3:long,
        browserEngineVersion4:long, browserLanguage, clientTimeZone:long, cookieEnabled:long, deviceCategory,
        javascriptEnabled:long, mobilePhone, mobilePhoneModel, operatingSystemRoot, physicalScreenHeight:long,
        physicalScreenWidth:long, screenColors:long, screenFormat:long, screenHeight:long, screenOrientation,
        screenWidth:long, windowClientHeight:long, windowClientWidth:long, ipAddress, regionCity, regionCountry,
        regionCityID:long, regionCountryID:long, isPageView:long, isTurboPage:long, isTurboApp:long,
        iFrame:long"""),
}

# The 83 columns of the wide hits table, in the order the table stores them.
HITS_WIDE_ORDER = """watchID, pageViewID, counterID, clientID, counterUserIDHash, date, dateTime, title, goalsID, URL,
referer, UTMCampaign, UTMContent, UTMMedium, UTMSource, UTMTerm, operatingSystem, from, hasGCLID, GCLID,
lastTrafficSource, lastSearchEngineRoot, lastSearchEngine, lastAdvEngine, lastSocialNetwork,
lastSocialNetworkProfile, recommendationSystem, messenger, browser, browserMajorVersion, browserMinorVersion,
browserCountry, browserEngine, browserEngineVersion1, browserEngineVersion2, browserEngineVersion3,
browserEngineVersion4, browserLanguage, clientTimeZone, cookieEnabled, deviceCategory, javascriptEnabled,
mobilePhone, mobilePhoneModel, operatingSystemRoot, physicalScreenHeight, physicalScreenWidth, screenColors,
screenFormat, screenHeight, screenOrientation, screenWidth, windowClientHeight, windowClientWidth, ipAddress,
regionCity, regionCountry, regionCityID, regionCountryID, isPageView, isTurboPage, isTurboApp, iFrame, link,
download, notBounce, artificial, ecommerce, params, parsedParamsKey1, parsedParamsKey2, parsedParamsKey3,
parsedParamsKey4, parsedParamsKey5, parsedParamsKey6, parsedParamsKey7, parsedParamsKey8, parsedParamsKey9,
parsedParamsKey10, httpError, shareService, shareURL, shareTitle"""

# Visits: sessions, key visitID.  Groups 1, 2, 4 and 13 carry their own fields.
VISITS_GROUPS = {
    1: ("basic", """parsedParamsKey1:list, parsedParamsKey10:list, parsedParamsKey2:list, parsedParamsKey3:list,
        parsedParamsKey4:list, parsedParamsKey5:list, parsedParamsKey6:list, parsedParamsKey7:list,
        parsedParamsKey8:list, parsedParamsKey9:list, goalsCurrency:list, goalsDateTime:list, goalsID:list,
        goalsOrder:list, goalsPrice:list, goalsSerialNumber:list, bounce:long, clientID, counterID:long,
        counterUserIDHash, dateTime:timestamp, dateTimeUTC:timestamp, endURL, ipAddress, isNewUser:long,
        pageViews:long, regionCity, regionCityID:long, regionCountry, regionCountryID:long, startURL,
        visitDuration:long, watchIDs:list"""),
    2: ("ecommerce", """impressionsProductVariant:list, impressionsURL:list, productsBrand:list,
        productsCategory:list, productsCategory1:list, productsCategory2:list, productsCategory3:list,
        productsCategory4:list, productsCoupon:list, productsCurrency:list, productsDiscount:list,
        productsEventTime:list, productsID:list, productsList:list, productsName:list, productsPosition:list,
        productsPrice:list, productsPurchaseID:list, productsQuantity:list, productsVariant:list,
        promotionCreative:list, promotionCreativeSlot:list, promotionEventTime:list, promotionID:list,
        promotionName:list, promotionPosition:list, promotionType:list, purchaseAffiliation:list,
        purchaseCoupon:list, purchaseCurrency:list, purchaseDateTime:list, purchaseID:list,
        purchaseProductQuantity:list, purchaseRevenue:list"""),
    4: ("device", """from, referer, browser, browserCountry, browserEngine, browserEngineVersion1:long,
        browserEngineVersion2:long, browserEngineVersion3:long, browserEngineVersion4:long, browserLanguage,
        browserMajorVersion:long, browserMinorVersion:long, clientTimeZone:long, cookieEnabled:long,
        deviceCategory, javascriptEnabled:long, mobilePhone, mobilePhoneModel, operatingSystem,
        operatingSystemRoot, physicalScreenHeight:long, physicalScreenWidth:long, screenColors:long,
        screenFormat, screenHeight:long, screenOrientation, screenWidth:long, windowClientHeight:long,
        windowClientWidth:long"""),
    13: ("product_events", """eventsProductBrand:list, eventsProductCategory:list, eventsProductCategory1:list,
        eventsProductCategory2:list, eventsProductCategory3:list, eventsProductCategory4:list,
        eventsProductCoupon:list, eventsProductCurrency:list, eventsProductDiscount:list,
        eventsProductEventTime:list, eventsProductID:list, eventsProductList:list, eventsProductName:list,
        eventsProductPosition:list, eventsProductPrice:list, eventsProductQuantity:list, eventsProductType:list,
        eventsProductVariant:list, impressionsDateTime:list, impressionsProductBrand:list,
        impressionsProductCategory:list, impressionsProductCategory1:list, impressionsProductCategory2:list,
        impressionsProductCategory3:list, impressionsProductCategory4:list, impressionsProductCoupon:list,
        impressionsProductCurrency:list, impressionsProductDiscount:list, impressionsProductEventTime:list,
        impressionsProductID:list, impressionsProductList:list, impressionsProductName:list,
        impressionsProductPrice:list, impressionsProductQuantity:list"""),
}

# The 27 attributes every attribution group repeats under its model prefix, in file order.
ATTRIBUTION_ATTRIBUTES = """AdvEngine, ClickBannerGroupName, CurrencyID, DirectBannerGroup:long, DirectClickBanner,
DirectClickBannerName, DirectClickOrder:long, DirectClickOrderName, DirectConditionType, DirectPhraseOrCond,
DirectPlatform, DirectPlatformType, GCLID, hasGCLID:long, Messenger, RecommendationSystem, ReferalSource,
SearchEngine, SearchEngineRoot, SocialNetwork, SocialNetworkProfile, TrafficSource, UTMCampaign, UTMContent,
UTMMedium, UTMSource, UTMTerm"""

# Attribution model prefix of each visits attribution group.
ATTRIBUTION_MODELS = {
    3: "automatic",
    5: "cross_device_first",
    6: "cross_device_last",
    7: "cross_device_last_significant",
    8: "cross_device_last_yandex_direct_click",
    9: "first",
    10: "last",
    11: "last_yandex_direct_click",
    12: "lastsign",
}

# Visits group 1 is stored with its session facts (bounce ... watchIDs) first, then its lists.
VISITS_FIRST_GROUP_SPLIT = "bounce"


def _build() -> dict[str, Log]:
    hits_groups = tuple(
        Group("hits", n, title, tuple(_fields(spec))) for n, (title, spec) in HITS_GROUPS.items()
    )
    attrs = _fields(ATTRIBUTION_ATTRIBUTES)
    visit_groups: list[Group] = []
    for n in range(1, 14):
        if n in VISITS_GROUPS:
            title, spec = VISITS_GROUPS[n]
            visit_groups.append(Group("visits", n, title, tuple(_fields(spec))))
        else:
            model = ATTRIBUTION_MODELS[n]
            payload = tuple((model + a, t) for a, t in attrs)
            visit_groups.append(Group("visits", n, f"attribution_{model}", payload, model=model))
    first = visit_groups[0].payload_names
    cut = first.index(VISITS_FIRST_GROUP_SPLIT)
    visits_order = ["visitID", "date", *first[cut:], *first[:cut]]
    for g in visit_groups[1:]:
        visits_order.extend(g.payload_names)
    hits_order = [c.strip() for c in HITS_WIDE_ORDER.replace("\n", " ").split(",")]
    return {
        "hits": Log("hits", "watchID", "ym:pv:", hits_groups, tuple(hits_order)),
        "visits": Log("visits", "visitID", "ym:s:", tuple(visit_groups), tuple(visits_order)),
    }


LOGS = _build()
HITS = LOGS["hits"]
VISITS = LOGS["visits"]
ATTRIBUTES = [(a, t) for a, t in _fields(ATTRIBUTION_ATTRIBUTES)]
