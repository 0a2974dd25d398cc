"""Properties of the published register on generated inputs (made-up rows)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from etabflow.plans import register as reg
from tests.helpers import spark_rows

SIRETS = [f"{i:05d}" for i in range(12)]
ZONES = ["QN1", "QN2", "HZ", "CSZ", "", None, "hz"]

etab_rows = st.lists(
    st.tuples(
        st.sampled_from(["001", "002", "003", "009"]),
        st.sampled_from(SIRETS),
        st.sampled_from([True, False, None]),
        st.sampled_from(["78000", "78190", "75001", " 78000", None, "97411"]),
        st.sampled_from(["A", "F", "f", None]),
        st.sampled_from(["2020-01-01", "2020-02-30", "2007-3-14", None, "inconnue"]),
        st.sampled_from(["2021-06-01", None, "1900-01-01"]),
    ),
    min_size=1,
    max_size=12,
    unique_by=lambda r: r[1],
)
geo_rows = st.lists(
    st.tuples(
        st.sampled_from(SIRETS),
        st.sampled_from(["2154", "5490", None]),
        st.sampled_from(ZONES),
        st.sampled_from(["78646", "75101", None, "2A004"]),
    ),
    max_size=15,
)

ETAB_SCHEMA = (
    "siren string, siret string, etablissementSiege boolean, codePostalEtablissement string, "
    "etatAdministratifEtablissement string, dateCreationEtablissement string, dateDebut string"
)


def _frames(spark, etab, geo):
    e = spark.createDataFrame(etab, ETAB_SCHEMA).selectExpr(
        "*", "'VILLE' AS libelleCommuneEtablissement", "'1' AS numeroVoieEtablissement",
        "'RUE' AS libelleVoieEtablissement",
    )
    g = spark.createDataFrame(
        [(s, p, z, "1", "11", c) for s, p, z, c in geo],
        "siret string, epsg string, plg_qp24 string, qualite_qp24 string, qualite_xy string, "
        "plg_code_commune string",
    )
    u = spark.createDataFrame(
        [("001", "ACME", None, None), ("002", None, "NOM", "Prénom"), ("001", "ALIAS", None, None)],
        "siren string, denominationUniteLegale string, nomUniteLegale string, prenomUsuelUniteLegale string",
    )
    labels = spark.createDataFrame([("QN1", "Zone un"), ("QN2", None)], "qpv_code string, nom_qpv string")
    return e, u, g, labels


def _run(spark, etab, geo, **kw):
    e, u, g, labels = _frames(spark, etab, geo)
    params = dict(department="78", metropolitan_only=True, as_of=dt.date(2026, 1, 1))
    params.update(kw)
    return reg.published_register(e, u, g, labels, **params)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(etab=etab_rows, geo=geo_rows)
def test_register_properties(spark, etab, geo):
    out = _run(spark, etab, geo).collect()
    kept = [r for r in etab if r[3] is not None and r[3].startswith("78")]
    per_site = {}
    for s, epsg, _, commune in geo:
        if epsg == "2154" and commune is not None and commune.startswith("78"):
            per_site[s] = per_site.get(s, 0) + 1
    # One row per kept site and counted geolocation row (at least one).
    assert len(out) == sum(max(1, per_site.get(r[1], 0)) for r in kept)
    for r in out:
        assert (r["nom_qpv"] is None) == (r["qpv_code"] is None)
        assert r["is_qpv"] is not None
        assert r["adresse"] is not None


@SETTINGS
@given(etab=etab_rows, geo=st.lists(
    st.tuples(st.sampled_from(SIRETS), st.sampled_from(["2154", "5490", None]),
              st.sampled_from(ZONES), st.sampled_from(["78646", "75101", None])),
    max_size=12, unique_by=lambda r: r[0]))
def test_unique_geolocations_keep_row_count(spark, etab, geo):
    base = _run(spark, etab, geo).count()
    kept = sum(1 for r in etab if r[3] is not None and r[3].startswith("78"))
    assert base == kept
    assert _run(spark, etab, geo, metropolitan_only=False).count() == kept


@SETTINGS
@given(etab=etab_rows, geo=geo_rows)
def test_repartitioning_does_not_change_result(spark, etab, geo):
    e, u, g, labels = _frames(spark, etab, geo)
    a = reg.published_register(e, u, g, labels, department=None, as_of=dt.date(2026, 1, 1))
    b = reg.published_register(e.repartition(3), u.repartition(2), g.repartition(4), labels,
                               department=None, as_of=dt.date(2026, 1, 1))
    assert spark_rows(a) == spark_rows(b)
