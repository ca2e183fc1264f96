"""Golden test data: a synthetic 13-record export with hand-computed expected results."""

from tests.support import make_export_bytes

EXPORT = make_export_bytes(
    "0;Argentina;d0;Reserva;90;20;Mendoza;Uco;;Ana;@ana;T0;Malbec;Alto",
    "1;Argentina;d1;;90;30;Mendoza;Uco;;Ana;@ana;T1;Malbec-Syrah;Alto",
    "2;Argentina;d2;;95;;Mendoza;Uco;;Ana;@ana;T2;Malbec;Alto",
    "3;Argentina;d3;;85;10;Salta;Cafayate;;Bo;@bo;T3;malbec;Peña",
    "4;Argentina;d4;;88;73;Salta;;;Bo;@bo2;T4;Bonarda;Pena",
    '5;US;"d5; ""oak""";;92;1200.50;California;Napa Valley;Napa;Cy;;T5;Merlot;Oak',
    "6;US;d6;;87;10.12;California;Napa Valley;Napa;Cy;;T6;Merlot;Oak",
    "7;US;d7;;87;10.13;California;Napa Valley;Napa;;;T7;Rosé;Oak",
    "8;Chile;d8;;84;0;Maipo;;;;;T8;Malbec;Sur",
    "9;Argentina;d0;Reserva;90;20;Mendoza;Uco;;Ana;@ana;T0;Malbec;Alto",
    "x1;US;d10;;80;abc;Oregon;Dundee;;;;T10;Merlot;Fir",
    "11;;d11;;;15;;;;;;T11;Merlot;Fir",
    "12; us ;d12;;89;-5;California;Napa Valley;;;;T12;Rose;Oak",
)

LOAD_COUNTS = {
    "staged": 13,
    "malformed": 0,
    "corrupt_id": 1,
    "countries": 3,
    "provinces": 4,
    "regions": 3,
    "varieties": 5,
    "tasters": 4,
    "wineries": 5,
    # Bo has two handles, so both of Bo's reviews are stored twice.
    "reviews": 14,
}

REPORTS = {
    "reviews_by_country": [(1, "ARGENTINA", 6), (2, "US", 4)],
    "top_varieties_in_region": [(1, "Merlot", 2), (2, "Rosé", 2)],
    "avg_price_by_points": [(87, "10.13"), (92, "1,200.50")],
    "priciest_tasters": [
        (1, "Cy", "605.31", 2),
        (2, "Bo", "41.50", 4),
        (3, "Ana", "23.33", 3),
    ],
    "top_varieties_in_country": [(1, "Malbec", 5), (2, "Malbec-Syrah", 1)],
    "wineries_by_variety_range": [(1, "Alto", 2), (2, "Peña", 1)],
    "best_wine_per_winery": [
        ("Alto", "T1", 90, "30.00"),
        *[("Alto", "T0", 90, "20.00")] * 2,
        *[("Peña", "T3", 85, "10.00")] * 2,
    ],
}
