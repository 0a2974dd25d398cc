"""Reference SQL (DuckDB dialect) stating what the register jobs return.

Each constant is a standalone query over the register tables registered as
views under their table names. The test suite runs it next to the Spark job
and compares the two results as multisets. The SQL spells out each rule
directly and shares no code with the Spark plans.
"""

from __future__ import annotations

# Reference date for ages and the department of the published register.
AS_OF_LITERAL = "DATE '2026-01-01'"
DEPARTMENT_LITERAL = "'78'"


def _strip(x: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return rf"regexp_replace({x}, '^[\s\x0B\x85\p{{Z}}]+|[\s\x0B\x85\p{{Z}}]+$', '', 'g')"


def _lenient_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d')::DATE END)"
    )


def _department(x: str) -> str:
    s = f"trim({x})"
    return f"(CASE WHEN starts_with({s}, '97') THEN substr({s}, 1, 3) ELSE substr({s}, 1, 2) END)"


_DISPLAY_NAME = "coalesce(denominationUniteLegale, nomUniteLegale || ' ' || prenomUsuelUniteLegale)"

_ZONE_QUALITY = (
    "CASE {x} WHEN '1' THEN 'Sûr' WHEN '2' THEN 'Probable' "
    "WHEN '3' THEN 'Aléatoire ou indéterminé' END"
)
_GEOCODING_QUALITY = (
    "CASE {x} WHEN '11' THEN 'Voie sûre, numéro trouvé' "
    "WHEN '12' THEN 'Voie sûre, position aléatoire dans la voie' "
    "WHEN '21' THEN 'Voie probable, numéro trouvé' "
    "WHEN '22' THEN 'Voie probable, position aléatoire dans la voie' "
    "WHEN '33' THEN 'Voie inconnue, position aléatoire dans la commune' END"
)

_IS_ZONE = "({x} IS NOT NULL AND {x} NOT IN ('', 'CSZ', 'HZ'))"

_LEGAL_UNIT_NAMES = f"""
  SELECT siren, min({_DISPLAY_NAME}) AS raison_sociale FROM legal_units GROUP BY siren
"""

_ZONE_LABELS = """
  SELECT code_qp AS qpv_code, min(lib_qp) AS nom_qpv
  FROM zone_labels WHERE code_qp IS NOT NULL GROUP BY code_qp
"""

_ESTABLISHMENT_FIELDS = f"""
  SELECT siren, siret,
         CASE WHEN etablissementSiege THEN 'Siège' ELSE 'Établissement' END AS type_etablissement,
         codePostalEtablissement AS code_postal,
         libelleCommuneEtablissement AS ville,
         {_strip("coalesce(numeroVoieEtablissement, '') || ' ' || coalesce(libelleVoieEtablissement, '')")} AS adresse,
         {_lenient_date("dateCreationEtablissement")} AS dateCreationEtablissement,
         etatAdministratifEtablissement,
         CASE WHEN etatAdministratifEtablissement = 'F' THEN {_lenient_date("dateDebut")} END
             AS dateFermetureEtablissement,
         {_lenient_date("dateDebut")} AS dateDebut,
         codePostalEtablissement
  FROM establishments
"""


def _register(where_etab: str, where_geo: str, with_extra: bool, departement: bool = False,
              geo_cond: str = "g.siret = e.siret") -> str:
    extra = (
        ", e.dateDebut, g.EPSG, g.PLG_QP24, g.QUALITE_QP24, g.QUALITE_XY, g.PLG_CODE_COMMUNE"
        if with_extra else ""
    )
    dep_col = "e.departement, " if departement else ""
    dep_expr = (
        ", CASE WHEN regexp_matches(codePostalEtablissement, '^[0-9]{2}') THEN "
        "CASE WHEN starts_with(codePostalEtablissement, '97') THEN substr(codePostalEtablissement, 1, 3) "
        "ELSE substr(codePostalEtablissement, 1, 2) END END AS departement"
        if departement else ""
    )
    return f"""
WITH ul AS ({_LEGAL_UNIT_NAMES}),
lbl AS ({_ZONE_LABELS}),
e0 AS ({_ESTABLISHMENT_FIELDS}),
e AS (SELECT * FROM (SELECT *{dep_expr} FROM e0) WHERE {where_etab}),
g AS (
  SELECT siret, epsg AS EPSG, plg_qp24 AS PLG_QP24, qualite_qp24 AS QUALITE_QP24,
         qualite_xy AS QUALITE_XY, plg_code_commune AS PLG_CODE_COMMUNE
  FROM geolocations WHERE {where_geo}
)
SELECT {dep_col}e.siren, e.siret, e.type_etablissement, ul.raison_sociale, e.code_postal, e.ville,
       e.adresse, e.dateCreationEtablissement, e.etatAdministratifEtablissement,
       e.dateFermetureEtablissement,
       round(datediff('day', e.dateCreationEtablissement,
                      coalesce(e.dateFermetureEtablissement, {AS_OF_LITERAL})) / 365.25, 1) + 0.0
           AS age_entreprise,
       coalesce({_IS_ZONE.format(x="g.PLG_QP24")}, false) AS is_qpv,
       g.PLG_QP24 AS qpv_code,
       coalesce(lbl.nom_qpv, g.PLG_QP24) AS nom_qpv,
       {_ZONE_QUALITY.format(x="g.QUALITE_QP24")} AS qpv_qualite,
       {_GEOCODING_QUALITY.format(x="g.QUALITE_XY")} AS geocodage_qualite{extra}
FROM e
LEFT JOIN ul ON ul.siren = e.siren
LEFT JOIN g ON {geo_cond}
LEFT JOIN lbl ON lbl.qpv_code = g.PLG_QP24
"""


# Department 78's published register (16 columns).
PUBLISHED_REGISTER = _register(
    f"starts_with(code_postal, {DEPARTMENT_LITERAL})",
    f"epsg = '2154' AND starts_with(plg_code_commune, {DEPARTMENT_LITERAL})",
    with_extra=False,
)

# The national published register (16 columns).
NATIONAL_PUBLISHED_REGISTER = _register("true", "epsg = '2154'", with_extra=False)

# The national enriched register (22 columns).
ENRICHED_REGISTER = _register("true", "epsg = '2154'", with_extra=True)

# Every department's published register with its department.
DEPARTMENT_PARTITIONED_REGISTER = _register(
    "departement IS NOT NULL",
    "epsg = '2154'",
    with_extra=False,
    departement=True,
    geo_cond="g.siret = e.siret AND starts_with(g.PLG_CODE_COMMUNE, e.departement)",
)

# Department 78's register with the zone-code column missing from geolocations.
PAD_MISSING_ZONE_COLUMNS = f"""
SELECT siren, siret, type_etablissement, raison_sociale, code_postal, ville, adresse,
       dateCreationEtablissement, etatAdministratifEtablissement, dateFermetureEtablissement,
       age_entreprise, CAST(NULL AS BOOLEAN) AS is_qpv, CAST(NULL AS VARCHAR) AS qpv_code,
       CAST(NULL AS VARCHAR) AS nom_qpv, CAST(NULL AS VARCHAR) AS qpv_qualite,
       CAST(NULL AS VARCHAR) AS geocodage_qualite
FROM ({PUBLISHED_REGISTER})
"""

# Row counts of the dual export of department 78's register.
DUAL_EXPORT = f"""
WITH r AS ({PUBLISHED_REGISTER})
SELECT 'parquet' AS format, 'sourcing_78_20260101_0930' AS base_name, count(*) AS row_count FROM r
UNION ALL
SELECT 'csv', 'sourcing_78_20260101_0930', count(*) FROM r
"""

PARQUET_SCAN_PROJECT = """
SELECT siren, siret, codePostalEtablissement AS code_postal, libelleCommuneEtablissement AS ville
FROM establishments
"""

GEOLOC_SCHEMA_CONFORM = """
SELECT CAST(siret AS VARCHAR) AS siret, CAST(epsg AS VARCHAR) AS EPSG,
       CAST(plg_qp24 AS VARCHAR) AS PLG_QP24, CAST(qualite_qp24 AS VARCHAR) AS QUALITE_QP24,
       CAST(qualite_xy AS VARCHAR) AS QUALITE_XY, CAST(plg_code_commune AS VARCHAR) AS PLG_CODE_COMMUNE
FROM geolocations
"""

POSTCODE_FILTER = f"""
SELECT siret, codePostalEtablissement FROM establishments
WHERE starts_with(codePostalEtablissement, {DEPARTMENT_LITERAL})
"""

METROPOLITAN_FILTER = "SELECT siret, epsg, plg_qp24 FROM geolocations WHERE epsg = '2154'"

COMMUNE_FILTER = f"""
SELECT siret, plg_code_commune, plg_qp24 FROM geolocations
WHERE starts_with(plg_code_commune, {DEPARTMENT_LITERAL})
"""

DISPLAY_NAME = f"SELECT siren, {_DISPLAY_NAME} AS raison_sociale FROM legal_units"

SITE_TYPE = """
SELECT siret, CASE WHEN etablissementSiege THEN 'Siège' ELSE 'Établissement' END AS type_etablissement
FROM establishments
"""

ESTABLISHMENT_ADDRESS = f"""
SELECT siret,
       {_strip("coalesce(numeroVoieEtablissement, '') || ' ' || coalesce(libelleVoieEtablissement, '')")}
           AS adresse
FROM establishments
"""

LENIENT_DATES = f"""
SELECT siret, {_lenient_date("dateCreationEtablissement")} AS dateCreationEtablissement,
       {_lenient_date("dateDebut")} AS dateDebut
FROM establishments
"""

CLOSURE_DATE = f"""
SELECT siret, CASE WHEN etatAdministratifEtablissement = 'F' THEN {_lenient_date("dateDebut")} END
           AS dateFermetureEtablissement
FROM establishments
"""

ESTABLISHMENT_AGE = f"""
SELECT siret,
       round(datediff('day', {_lenient_date("dateCreationEtablissement")},
             coalesce(CASE WHEN etatAdministratifEtablissement = 'F'
                           THEN {_lenient_date("dateDebut")} END, {AS_OF_LITERAL})) / 365.25, 1) + 0.0
           AS age_entreprise
FROM establishments
"""

ZONE_FLAG = f"""
SELECT siret, coalesce({_IS_ZONE.format(x="plg_qp24")}, false) AS is_qpv, plg_qp24 AS qpv_code
FROM geolocations
"""

QUALITY_LABELS = f"""
SELECT siret, {_ZONE_QUALITY.format(x="qualite_qp24")} AS qpv_qualite,
       {_GEOCODING_QUALITY.format(x="qualite_xy")} AS geocodage_qualite
FROM geolocations
"""

DEDUPE_LEGAL_UNITS = _LEGAL_UNIT_NAMES

DEDUPE_ZONE_LABELS = _ZONE_LABELS

JOIN_LEGAL_UNITS = f"""
WITH ul AS ({_LEGAL_UNIT_NAMES})
SELECT e.siren, e.siret, e.codePostalEtablissement AS code_postal, ul.raison_sociale
FROM establishments e LEFT JOIN ul ON ul.siren = e.siren
WHERE starts_with(e.codePostalEtablissement, {DEPARTMENT_LITERAL})
"""

JOIN_GEOLOCATION = """
SELECT e.siret, e.siren, g.epsg, g.plg_qp24, g.qualite_qp24, g.qualite_xy, g.plg_code_commune
FROM establishments e LEFT JOIN geolocations g ON g.siret = e.siret
"""

ZONE_LABEL_LOOKUP = f"""
WITH lbl AS ({_ZONE_LABELS}),
codes AS (SELECT DISTINCT plg_qp24 AS qpv_code FROM geolocations WHERE plg_qp24 IS NOT NULL)
SELECT codes.qpv_code, coalesce(lbl.nom_qpv, codes.qpv_code) AS nom_qpv
FROM codes LEFT JOIN lbl ON lbl.qpv_code = codes.qpv_code
"""

ZONE_LABEL_FALLBACK = """
SELECT DISTINCT plg_qp24 AS qpv_code, plg_qp24 AS nom_qpv FROM geolocations WHERE plg_qp24 IS NOT NULL
"""

ZONE_LABELS_FROM_GEOJSON = """
SELECT properties.code_qp AS qpv_code, min(properties.lib_qp) AS nom_qpv
FROM zone_features WHERE properties.code_qp IS NOT NULL GROUP BY 1
"""

_DEPT = _department("codePostalEtablissement")
_ACTIVE = "coalesce(etatAdministratifEtablissement = 'A', false)"

_ZONE_MEMBERS = f"""
  SELECT DISTINCT siret, plg_qp24 AS qpv_code FROM geolocations
  WHERE epsg = '2154' AND {_IS_ZONE.format(x="plg_qp24")}
"""

DEPARTMENT_OVERVIEW = f"""
WITH z AS (SELECT DISTINCT siret FROM ({_ZONE_MEMBERS}))
SELECT {_DEPT} AS departement, count(*) AS sites,
       count(*) FILTER (WHERE etatAdministratifEtablissement = 'A') AS active,
       count(*) FILTER (WHERE etatAdministratifEtablissement = 'F') AS closed,
       count(*) FILTER (WHERE etablissementSiege) AS head_offices,
       count(*) FILTER (WHERE z.siret IS NOT NULL) AS in_zone
FROM establishments e LEFT JOIN z ON z.siret = e.siret
GROUP BY 1
"""

ZONE_ESTABLISHMENT_COUNTS = f"""
WITH m AS ({_ZONE_MEMBERS}), lbl AS ({_ZONE_LABELS})
SELECT m.qpv_code, coalesce(lbl.nom_qpv, m.qpv_code) AS nom_qpv,
       count(DISTINCT e.siret) AS sites,
       count(DISTINCT e.siret) FILTER (WHERE e.etatAdministratifEtablissement = 'A') AS active_sites,
       count(DISTINCT e.siret) FILTER (WHERE e.etablissementSiege) AS head_offices
FROM m JOIN establishments e ON e.siret = m.siret
LEFT JOIN lbl ON lbl.qpv_code = m.qpv_code
GROUP BY m.qpv_code, lbl.nom_qpv
"""

ZONE_SECTOR_MIX = f"""
WITH m AS ({_ZONE_MEMBERS})
SELECT m.qpv_code, substr(e.activitePrincipaleEtablissement, 1, 2) AS division,
       count(DISTINCT e.siret) AS active_sites
FROM m JOIN establishments e ON e.siret = m.siret
WHERE e.etatAdministratifEtablissement = 'A'
GROUP BY 1, 2
"""

DEPARTMENT_ZONE_RANKING = f"""
WITH m AS ({_ZONE_MEMBERS}),
c AS (
  SELECT {_DEPT} AS departement, m.qpv_code, count(DISTINCT e.siret) AS active_sites
  FROM m JOIN establishments e ON e.siret = m.siret
  WHERE e.etatAdministratifEtablissement = 'A'
  GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY departement ORDER BY active_sites DESC) AS INTEGER) AS zone_rank
      FROM c WHERE departement IS NOT NULL)
SELECT departement, qpv_code, active_sites, zone_rank FROM r WHERE zone_rank <= 10 AND active_sites >= 1
"""

CREATIONS_BY_YEAR = f"""
SELECT {_DEPT} AS departement,
       CAST(year({_lenient_date("dateCreationEtablissement")}) AS INTEGER) AS creation_year,
       count(*) AS sites
FROM establishments GROUP BY 1, 2
"""

CLOSURES_BY_MONTH = f"""
WITH c AS (
  SELECT {_DEPT} AS departement,
         CASE WHEN etatAdministratifEtablissement = 'F' THEN {_lenient_date("dateDebut")} END AS closed_on
  FROM establishments
)
SELECT departement, CAST(date_trunc('month', closed_on) AS DATE) AS month, count(*) AS closures
FROM c WHERE closed_on IS NOT NULL GROUP BY 1, 2
"""

SURVIVAL_COHORTS = f"""
WITH c AS (
  SELECT CAST(year({_lenient_date("dateCreationEtablissement")}) AS INTEGER) AS creation_year,
         etatAdministratifEtablissement = 'A' AS active
  FROM establishments
)
SELECT creation_year, count(*) AS created, count(*) FILTER (WHERE active) AS still_active,
       (count(*) FILTER (WHERE active)) / count(*) AS active_share
FROM c WHERE creation_year IS NOT NULL GROUP BY 1
"""

_AGE = f"""round(datediff('day', {_lenient_date("dateCreationEtablissement")},
             coalesce(CASE WHEN etatAdministratifEtablissement = 'F'
                           THEN {_lenient_date("dateDebut")} END, {AS_OF_LITERAL})) / 365.25, 1) + 0.0"""

AGE_BAND_DISTRIBUTION = f"""
WITH a AS (SELECT {_DEPT} AS departement, {_AGE} AS age FROM establishments)
SELECT departement,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'negative' WHEN age < 1 THEN '0-1'
            WHEN age < 3 THEN '1-3' WHEN age < 5 THEN '3-5' WHEN age < 10 THEN '5-10'
            WHEN age < 20 THEN '10-20' ELSE '20+' END AS age_band,
       count(*) AS sites
FROM a GROUP BY 1, 2
"""

GEOCODING_QUALITY_MIX = f"""
SELECT {_department("code_postal")} AS departement, geocodage_qualite, count(*) AS row_count
FROM ({ENRICHED_REGISTER}) GROUP BY 1, 2
"""

REGISTER_QUALITY_SCORECARD = f"""
SELECT {_department("code_postal")} AS departement, count(*) AS row_count,
       count(*) FILTER (WHERE raison_sociale IS NULL) AS null_name,
       count(*) FILTER (WHERE age_entreprise IS NULL) AS null_age,
       count(*) FILTER (WHERE age_entreprise < 0) AS negative_age,
       count(*) FILTER (WHERE adresse = '') AS empty_address,
       count(*) FILTER (WHERE dateFermetureEtablissement IS NOT NULL) AS with_closure,
       count(*) FILTER (WHERE is_qpv) AS in_zone
FROM ({NATIONAL_PUBLISHED_REGISTER}) GROUP BY 1
"""

ACTIVE_ZONE_ESTABLISHMENTS = f"""
SELECT DISTINCT siret, raison_sociale, adresse, qpv_code, nom_qpv
FROM ({PUBLISHED_REGISTER}) WHERE is_qpv AND etatAdministratifEtablissement = 'A'
"""

LEGAL_UNIT_SITE_COUNTS = f"""
WITH z AS (SELECT DISTINCT siret FROM ({_ZONE_MEMBERS})), ul AS ({_LEGAL_UNIT_NAMES}),
c AS (
  SELECT e.siren, count(*) AS sites,
         count(*) FILTER (WHERE e.etatAdministratifEtablissement = 'A') AS active_sites,
         count(DISTINCT {_department("e.codePostalEtablissement")}) AS departments,
         count(*) FILTER (WHERE z.siret IS NOT NULL) AS zone_sites
  FROM establishments e LEFT JOIN z ON z.siret = e.siret GROUP BY 1
)
SELECT c.siren, ul.raison_sociale, sites, active_sites, departments, zone_sites
FROM c LEFT JOIN ul ON ul.siren = c.siren
"""

LARGEST_NETWORKS = f"""
WITH ul AS ({_LEGAL_UNIT_NAMES}),
c AS (SELECT siren, count(*) AS active_sites FROM establishments
      WHERE etatAdministratifEtablissement = 'A' GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY active_sites DESC) AS INTEGER) AS network_rank FROM c)
SELECT r.siren, ul.raison_sociale, active_sites, network_rank
FROM r LEFT JOIN ul ON ul.siren = r.siren WHERE network_rank <= 100 AND active_sites >= 1
"""

MULTI_DEPARTMENT_LEGAL_UNITS = f"""
WITH p AS (SELECT DISTINCT siren, {_DEPT} AS d FROM establishments
           WHERE etatAdministratifEtablissement = 'A' AND {_DEPT} IS NOT NULL)
SELECT siren, count(*) AS department_count, list_sort(list(d)) AS departements
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_ESTABLISHMENTS = """
SELECT siret, siren FROM establishments e
WHERE NOT EXISTS (SELECT 1 FROM legal_units u WHERE u.siren = e.siren)
"""

ORPHAN_GEOLOCATIONS = """
SELECT siret, count(*) AS geo_rows FROM geolocations g
WHERE NOT EXISTS (SELECT 1 FROM establishments e WHERE e.siret = g.siret) GROUP BY 1
"""

MISSING_GEOLOCATIONS = """
SELECT siret, codePostalEtablissement, etatAdministratifEtablissement FROM establishments e
WHERE NOT EXISTS (SELECT 1 FROM geolocations g WHERE g.siret = e.siret)
"""

DUPLICATE_GEOLOCATION_REPORT = """
WITH d AS (SELECT DISTINCT * FROM geolocations)
SELECT g.siret, g.geo_rows, d2.zone_codes, d2.distinct_rows = 1 AS identical
FROM (SELECT siret, count(*) AS geo_rows FROM geolocations GROUP BY 1 HAVING count(*) >= 2) g
JOIN (SELECT siret, count(*) AS distinct_rows, count(DISTINCT plg_qp24) AS zone_codes FROM d GROUP BY 1) d2
  ON d2.siret = g.siret
"""

CONFLICTING_LEGAL_UNIT_DUPLICATES = f"""
SELECT siren, count(*) AS unit_rows, count(DISTINCT {_DISPLAY_NAME}) AS distinct_names,
       min({_DISPLAY_NAME}) AS kept_name
FROM legal_units GROUP BY 1 HAVING count(*) >= 2
"""

POSTCODE_COMMUNE_MISMATCH = """
SELECT DISTINCT e.siret, e.codePostalEtablissement, g.plg_code_commune
FROM establishments e JOIN geolocations g ON g.siret = e.siret
WHERE e.codePostalEtablissement IS NOT NULL AND g.plg_code_commune IS NOT NULL
  AND substr(g.plg_code_commune, 1, 2) <> substr(e.codePostalEtablissement, 1, 2)
"""

UNMAPPED_ZONE_CODES = f"""
SELECT plg_qp24 AS qpv_code, count(*) AS geo_rows, count(DISTINCT siret) AS sites
FROM geolocations g
WHERE {_IS_ZONE.format(x="plg_qp24")}
  AND NOT EXISTS (SELECT 1 FROM zone_labels l WHERE l.code_qp = g.plg_qp24)
GROUP BY 1
"""

CONFLICTING_ZONE_LABELS = """
SELECT code_qp AS qpv_code, list_sort(list(DISTINCT lib_qp)) AS labels
FROM zone_labels WHERE code_qp IS NOT NULL AND lib_qp IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT lib_qp) >= 2
"""

INVALID_DATE_QUARANTINE = f"""
SELECT siret, 'dateCreationEtablissement' AS column_name, dateCreationEtablissement AS raw_value
FROM establishments
WHERE dateCreationEtablissement IS NOT NULL AND {_lenient_date("dateCreationEtablissement")} IS NULL
UNION ALL
SELECT siret, 'dateDebut', dateDebut FROM establishments
WHERE dateDebut IS NOT NULL AND {_lenient_date("dateDebut")} IS NULL
"""

HEAD_OFFICE_CONSISTENCY = """
SELECT siren, count(*) AS sites, count(*) FILTER (WHERE etablissementSiege) AS head_offices,
       count(*) FILTER (WHERE etablissementSiege IS NULL) AS null_flags
FROM establishments GROUP BY 1 HAVING count(*) FILTER (WHERE etablissementSiege) <> 1
"""

_LUHN_OK = """(list_sum(list_transform(range(14), lambda i:
    CASE WHEN i % 2 = 1 THEN (CASE WHEN CAST(substr(reverse(siret), i + 1, 1) AS INTEGER) * 2 > 9
                              THEN CAST(substr(reverse(siret), i + 1, 1) AS INTEGER) * 2 - 9
                              ELSE CAST(substr(reverse(siret), i + 1, 1) AS INTEGER) * 2 END)
         ELSE CAST(substr(reverse(siret), i + 1, 1) AS INTEGER) END)) % 10 = 0)"""

REGISTER_INPUT_VALIDATION = f"""
SELECT siret, 'siren_format' AS reason, siren AS value FROM establishments
WHERE NOT coalesce(regexp_full_match(siren, '[0-9]{{9}}'), false)
UNION ALL
SELECT siret, 'siret_format', siret FROM establishments
WHERE NOT coalesce(regexp_full_match(siret, '[0-9]{{14}}'), false)
UNION ALL
SELECT siret, 'siret_prefix', siret FROM establishments
WHERE NOT coalesce(substr(siret, 1, 9) = siren, false)
UNION ALL
SELECT siret, 'siret_check_digit', siret FROM establishments
WHERE coalesce(regexp_full_match(siret, '[0-9]{{14}}'), false) AND NOT {_LUHN_OK}
UNION ALL
SELECT siret, 'state', etatAdministratifEtablissement FROM establishments
WHERE NOT coalesce(etatAdministratifEtablissement IN ('A', 'F'), false)
UNION ALL
SELECT siret, 'postcode', codePostalEtablissement FROM establishments
WHERE NOT coalesce(regexp_full_match(codePostalEtablissement, '[0-9]{{5}}'), false)
"""

_FEED = "(SELECT DISTINCT * FROM establishment_changes)"

CHANGE_FEED_DEDUP = f"""
SELECT change_id, siret, siren, changed_at, received_at, change_kind, etablissementSiege,
       codePostalEtablissement, libelleCommuneEtablissement, codeCommuneEtablissement,
       numeroVoieEtablissement, libelleVoieEtablissement, dateCreationEtablissement, dateDebut,
       etatAdministratifEtablissement, activitePrincipaleEtablissement
FROM {_FEED}
"""

DAILY_CHANGE_COUNTS = f"""
SELECT CAST(changed_at AS DATE) AS day, change_kind, count(DISTINCT change_id) AS messages,
       count(DISTINCT siret) AS sites
FROM {_FEED} GROUP BY 1, 2
"""

MONTHLY_CHANGE_SUMMARY = f"""
SELECT {_DEPT} AS departement, change_kind, count(DISTINCT change_id) AS messages,
       count(DISTINCT siret) AS sites
FROM {_FEED} GROUP BY 1, 2
"""

ESTABLISHMENT_HISTORY_INTERVALS = f"""
SELECT siret, change_id, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current,
       etatAdministratifEtablissement, codePostalEtablissement
FROM {_FEED}
WINDOW w AS (PARTITION BY siret ORDER BY changed_at, change_id)
"""

ESTABLISHMENT_STATE_AS_OF = f"""
WITH f AS (
  SELECT * FROM {_FEED} WHERE changed_at <= TIMESTAMPTZ '2026-12-15 00:00:00+00'
),
w AS (
  SELECT siret, arg_max(change_id, (changed_at, change_id)) AS change_id,
         arg_max(etatAdministratifEtablissement, (changed_at, change_id)) AS st,
         arg_max(codePostalEtablissement, (changed_at, change_id)) AS pc
  FROM f GROUP BY 1
)
SELECT coalesce(w.siret, e.siret) AS siret,
       CASE WHEN w.siret IS NOT NULL THEN 'feed' ELSE 'stock' END AS source,
       w.change_id,
       CASE WHEN w.siret IS NOT NULL THEN w.st ELSE e.etatAdministratifEtablissement END
           AS etatAdministratifEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.pc ELSE e.codePostalEtablissement END
           AS codePostalEtablissement
FROM establishments e FULL OUTER JOIN w ON w.siret = e.siret
"""

_WINNERS = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY siret ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM {_FEED}
  ) WHERE rn = 1
"""

ESTABLISHMENT_UPSERT = f"""
WITH w AS ({_WINNERS})
SELECT CASE WHEN w.siret IS NOT NULL THEN w.siren ELSE e.siren END AS siren,
       CASE WHEN w.siret IS NOT NULL THEN right(w.siret, 5) ELSE e.nic END AS nic,
       coalesce(e.siret, w.siret) AS siret,
       e.statutDiffusionEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.dateCreationEtablissement ELSE e.dateCreationEtablissement END
           AS dateCreationEtablissement,
       e.trancheEffectifsEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.changed_at ELSE e.dateDernierTraitementEtablissement END
           AS dateDernierTraitementEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.etablissementSiege ELSE e.etablissementSiege END
           AS etablissementSiege,
       e.complementAdresseEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.numeroVoieEtablissement ELSE e.numeroVoieEtablissement END
           AS numeroVoieEtablissement,
       e.indiceRepetitionEtablissement,
       e.typeVoieEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.libelleVoieEtablissement ELSE e.libelleVoieEtablissement END
           AS libelleVoieEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.codePostalEtablissement ELSE e.codePostalEtablissement END
           AS codePostalEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.libelleCommuneEtablissement ELSE e.libelleCommuneEtablissement END
           AS libelleCommuneEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.codeCommuneEtablissement ELSE e.codeCommuneEtablissement END
           AS codeCommuneEtablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.dateDebut ELSE e.dateDebut END AS dateDebut,
       CASE WHEN w.siret IS NOT NULL THEN w.etatAdministratifEtablissement
            ELSE e.etatAdministratifEtablissement END AS etatAdministratifEtablissement,
       e.enseigne1Etablissement,
       CASE WHEN w.siret IS NOT NULL THEN w.activitePrincipaleEtablissement
            ELSE e.activitePrincipaleEtablissement END AS activitePrincipaleEtablissement
FROM establishments e FULL OUTER JOIN w ON w.siret = e.siret
"""

STREAM_ESTABLISHMENT_STATE = f"""
WITH w AS ({_WINNERS})
SELECT siret, change_id, changed_at, change_kind, etatAdministratifEtablissement,
       codePostalEtablissement, dateDebut
FROM w
"""

# Upper bound allowed for the streamed daily counts: every distinct message.
STREAM_CHANGE_COUNTS_WINDOWED = f"""
SELECT CAST(CAST(changed_at AS DATE) AS TIMESTAMPTZ) AS window_start,
       CAST(CAST(changed_at AS DATE) AS TIMESTAMPTZ) + INTERVAL 1 DAY AS window_end,
       change_kind, count(DISTINCT change_id) AS messages
FROM {_FEED} GROUP BY 1, 2, 3
"""

STREAM_LATE_CHANGE_QUARANTINE = f"""
SELECT change_id, siret, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM {_FEED}
WHERE epoch_us(received_at) - epoch_us(changed_at) > CAST(86400000000 AS BIGINT)
"""

STREAM_ZONE_CLOSURE_ALERTS = f"""
WITH m AS ({_ZONE_MEMBERS}), lbl AS ({_ZONE_LABELS})
SELECT DISTINCT f.change_id, f.siret, f.changed_at, m.qpv_code, coalesce(lbl.nom_qpv, m.qpv_code) AS nom_qpv
FROM {_FEED} f JOIN m ON m.siret = f.siret LEFT JOIN lbl ON lbl.qpv_code = m.qpv_code
WHERE f.etatAdministratifEtablissement = 'F'
"""

STREAM_ACTIVE_SITES_BY_DEPARTMENT = f"""
SELECT {_DEPT} AS departement, count(*) AS active_sites
FROM ({ESTABLISHMENT_UPSERT}) WHERE etatAdministratifEtablissement = 'A'
GROUP BY 1
"""

INCREMENTAL_REGISTER_REFRESH = _register(
    f"starts_with(code_postal, {DEPARTMENT_LITERAL})",
    f"epsg = '2154' AND starts_with(plg_code_commune, {DEPARTMENT_LITERAL})",
    with_extra=False,
).replace("FROM establishments\n", f"FROM ({ESTABLISHMENT_UPSERT})\n", 1)

ZONE_EXTENT = """
WITH r AS (
  SELECT feature_id, properties.code_qp AS code_qp, geometry.coordinates[1] AS ring
  FROM zone_features WHERE geometry IS NOT NULL AND properties.code_qp IS NOT NULL
)
SELECT feature_id, code_qp,
       CAST(len(ring) - CASE WHEN len(ring) > 1 AND ring[1] = ring[len(ring)] THEN 1 ELSE 0 END AS INTEGER)
           AS vertex_count,
       list_min(list_transform(ring, lambda p: p[1])) AS min_lon,
       list_max(list_transform(ring, lambda p: p[1])) AS max_lon,
       list_min(list_transform(ring, lambda p: p[2])) AS min_lat,
       list_max(list_transform(ring, lambda p: p[2])) AS max_lat
FROM r WHERE ring IS NOT NULL AND len(ring) > 0
"""

NEAREST_ZONE_DISTANCE = """
WITH r AS (
  SELECT properties.code_qp AS code_qp, geometry.coordinates[1] AS ring
  FROM zone_features WHERE geometry IS NOT NULL AND properties.code_qp IS NOT NULL
),
p AS (
  SELECT code_qp, CASE WHEN len(ring) > 1 AND ring[1] = ring[len(ring)] THEN ring[1:len(ring) - 1]
                       ELSE ring END AS pts
  FROM r WHERE ring IS NOT NULL AND len(ring) > 0
),
c AS (
  SELECT code_qp, list_avg(list_transform(pts, lambda q: q[1])) AS lon,
         list_avg(list_transform(pts, lambda q: q[2])) AS lat
  FROM p
),
s AS (
  SELECT DISTINCT siret, x_longitude, y_latitude FROM geolocations
  WHERE epsg = '2154' AND plg_qp24 = 'HZ' AND x_longitude IS NOT NULL AND y_latitude IS NOT NULL
),
d AS (
  SELECT s.siret, s.x_longitude, s.y_latitude, c.code_qp,
         2 * 6371008.8 * asin(sqrt(
           pow(sin(radians(c.lat - s.y_latitude) / 2), 2)
           + cos(radians(s.y_latitude)) * cos(radians(c.lat))
             * pow(sin(radians(c.lon - s.x_longitude) / 2), 2))) AS distance_m
  FROM s, c
)
SELECT siret, x_longitude, y_latitude,
       arg_min(code_qp, (distance_m, code_qp)) AS nearest_code, min(distance_m) AS distance_m
FROM d GROUP BY 1, 2, 3
"""

ZONE_CREATIONS_BY_MONTH = f"""
WITH m AS ({_ZONE_MEMBERS})
SELECT m.qpv_code, CAST(date_trunc('month', {_lenient_date("e.dateCreationEtablissement")}) AS DATE) AS month,
       count(DISTINCT e.siret) AS created_sites
FROM m JOIN establishments e ON e.siret = m.siret
WHERE {_lenient_date("e.dateCreationEtablissement")} IS NOT NULL
GROUP BY 1, 2
"""

ZONE_CHANGE_SUMMARY = f"""
WITH m AS ({_ZONE_MEMBERS})
SELECT m.qpv_code, f.change_kind, count(DISTINCT f.change_id) AS messages,
       count(DISTINCT f.siret) AS sites
FROM {_FEED} f JOIN m ON m.siret = f.siret
GROUP BY 1, 2
"""

ZONE_CLOSURE_RATE_BY_MONTH = f"""
WITH m AS ({_ZONE_MEMBERS}),
s AS (
  SELECT siret, {_lenient_date("dateCreationEtablissement")} AS c,
         CASE WHEN etatAdministratifEtablissement = 'F' THEN {_lenient_date("dateDebut")} END AS f
  FROM establishments
),
j AS (SELECT m.qpv_code, s.c, s.f FROM m JOIN s ON s.siret = m.siret),
cl AS (
  SELECT qpv_code, CAST(date_trunc('month', f) AS DATE) AS month, count(*) AS closures
  FROM j WHERE f IS NOT NULL GROUP BY 1, 2
),
a AS (
  SELECT cl.qpv_code, cl.month, cl.closures,
         (SELECT count(*) FROM j
          WHERE j.qpv_code = cl.qpv_code AND j.c < cl.month
            AND NOT (j.f IS NOT NULL AND j.f < cl.month)) AS active_at_start
  FROM cl
)
SELECT qpv_code, month, closures, active_at_start,
       CASE WHEN active_at_start > 0 THEN closures / active_at_start END AS closure_rate
FROM a
"""

ESTABLISHMENT_HISTORY_EXPORT = f"""
SELECT strftime(CAST(valid_from AS DATE), '%Y-%m') AS valid_month, *
FROM ({ESTABLISHMENT_HISTORY_INTERVALS})
"""


CHANGE_FEED_ARCHIVE = """
SELECT DISTINCT ON (change_id) CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, *
FROM establishment_changes
"""


# --- releases, replacements and erasure ---------------------------------------


def _on_merged_stock(query: str) -> str:
    return query.replace("FROM establishments\n", f"FROM ({ESTABLISHMENT_UPSERT})\n", 1)


_PUBLISHED = [
    "siren", "siret", "type_etablissement", "raison_sociale", "code_postal", "ville", "adresse",
    "dateCreationEtablissement", "etatAdministratifEtablissement", "dateFermetureEtablissement",
    "age_entreprise", "is_qpv", "qpv_code", "nom_qpv", "qpv_qualite", "geocodage_qualite",
]


def _release(query: str) -> str:
    """Per department and site, the distinct values of each column and of all."""
    values = ", ".join(f"list_sort(list(DISTINCT coalesce('=' || {c}, ''))) AS {c}_values" for c in _PUBLISHED)
    whole = ", ".join(_PUBLISHED)
    return f"""
SELECT departement AS d, siret AS s, list_sort(list(DISTINCT CAST(row({whole}) AS VARCHAR))) AS all_rows, {values}
FROM ({query}) GROUP BY departement, siret"""


_CHANGED = ", ".join(f"CASE WHEN p.{c}_values <> n.{c}_values THEN '{c}' END" for c in sorted(_PUBLISHED))

MONTHLY_RELEASE_CHANGES = f"""
WITH p AS ({_release(DEPARTMENT_PARTITIONED_REGISTER)}),
n AS ({_release(_on_merged_stock(DEPARTMENT_PARTITIONED_REGISTER))})
SELECT coalesce(p.d, n.d) AS departement, coalesce(p.s, n.s) AS siret,
       CASE WHEN p.s IS NULL THEN 'added' WHEN n.s IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN p.s IS NULL OR n.s IS NULL THEN [] ELSE
         list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS changed_columns
FROM p FULL OUTER JOIN n ON p.d = n.d AND p.s = n.s
WHERE p.all_rows IS DISTINCT FROM n.all_rows
"""

# The national register with labels taken from the zone features.
FIRST_RUN_FROM_GEOJSON = NATIONAL_PUBLISHED_REGISTER.replace(_ZONE_LABELS, ZONE_LABELS_FROM_GEOJSON, 1)

EXPORT_REPLACEMENT = f"""
SELECT format, r.* FROM ({INCREMENTAL_REGISTER_REFRESH}) r, (VALUES ('parquet'), ('csv')) f(format)
"""

RESTRICTED_SITE_ERASURE = f"""
SELECT * FROM ({DEPARTMENT_PARTITIONED_REGISTER}) WHERE siret NOT IN (
  SELECT siret FROM establishments WHERE statutDiffusionEtablissement = 'P' OR siren IN (
    SELECT siren FROM legal_units WHERE statutDiffusionUniteLegale = 'P'))
"""

# --- companies and addresses --------------------------------------------------

COMPANY_DOCUMENTS = f"""
WITH r AS ({NATIONAL_PUBLISHED_REGISTER}),
site AS (
  SELECT siren, siret, type_etablissement, adresse, code_postal, ville, etatAdministratifEtablissement,
         coalesce(list_sort(list(DISTINCT {{'qpv_code': qpv_code, 'nom_qpv': nom_qpv}}) FILTER (is_qpv)), []) AS zones
  FROM r GROUP BY ALL
),
company AS (
  SELECT siren, list({{'siret': siret, 'type_etablissement': type_etablissement, 'adresse': adresse,
                      'code_postal': code_postal, 'ville': ville,
                      'etatAdministratifEtablissement': etatAdministratifEtablissement, 'zones': zones}}
                    ORDER BY siret) AS sites
  FROM site GROUP BY siren
)
SELECT coalesce(u.siren, c.siren) AS siren, raison_sociale, coalesce(sites, []) AS sites
FROM ({_LEGAL_UNIT_NAMES}) u FULL OUTER JOIN company c ON c.siren = u.siren
"""


def _squeezed(x: str) -> str:
    return _strip(rf"regexp_replace(upper({x}), '[\s\x0B\x85\p{{Z}}]+', ' ', 'g')")


_ADDRESSES = f"""
  SELECT *, CASE WHEN libelleVoieEtablissement IS NOT NULL AND codePostalEtablissement IS NOT NULL THEN
    concat_ws(' ', {_squeezed("numeroVoieEtablissement")}, {_squeezed("indiceRepetitionEtablissement")},
              {_squeezed("typeVoieEtablissement")}, {_squeezed("libelleVoieEtablissement")},
              {_strip("codePostalEtablissement")}) END AS address_key
  FROM establishments
"""

ZONE_STATUS_RECOVERY = f"""
WITH a AS ({_ADDRESSES}),
v AS (
  SELECT DISTINCT a.address_key, a.siret, g.plg_qp24 AS code FROM a JOIN geolocations g ON g.siret = a.siret
  WHERE g.epsg = '2154' AND g.plg_qp24 <> '' AND a.address_key IS NOT NULL
),
best AS (
  SELECT address_key, code, count(*) AS n,
         row_number() OVER (PARTITION BY address_key ORDER BY count(*) DESC, code) AS place
  FROM v GROUP BY address_key, code
),
total AS (SELECT address_key, count(DISTINCT siret) AS n FROM v GROUP BY address_key)
SELECT a.siret, b.code AS qpv_code, CASE WHEN b.code IS NOT NULL THEN {_IS_ZONE.format(x="b.code")} END AS is_qpv,
       coalesce(t.n, 0) AS evidence_sites, coalesce(b.n, 0) AS agreeing_sites
FROM a LEFT JOIN best b ON b.address_key = a.address_key AND b.place = 1
LEFT JOIN total t ON t.address_key = a.address_key
WHERE a.siret NOT IN (SELECT siret FROM geolocations)
"""

SITE_SUCCESSIONS = f"""
WITH s AS (
  SELECT siret, siren, address_key, activitePrincipaleEtablissement AS activity,
         {_lenient_date("dateCreationEtablissement")} AS opened_on,
         CASE WHEN etatAdministratifEtablissement = 'F' THEN {_lenient_date("dateDebut")} END AS closed_on
  FROM ({_ADDRESSES})
)
SELECT c.siret, c.closed_on, o.siret AS successor_siret, o.opened_on
FROM s c JOIN s o ON o.address_key = c.address_key AND o.activity = c.activity AND o.siren <> c.siren
  AND o.opened_on BETWEEN c.closed_on AND c.closed_on + 90
QUALIFY row_number() OVER (PARTITION BY c.siret ORDER BY o.opened_on, o.siret) = 1
"""

# --- two time axes --------------------------------------------------------------

# Every message is compared with what was known at each time its site heard
# something; neighbouring times with the same validity are joined.
REGISTER_AS_KNOWN_ON = """
WITH m AS (
  SELECT siret, NULL AS change_id, TIMESTAMP '0001-01-01' AS changed, TIMESTAMP '0001-01-01' AS received,
         etatAdministratifEtablissement AS state, codePostalEtablissement AS postcode FROM establishments
  UNION ALL
  SELECT DISTINCT siret, change_id, changed_at, received_at, etatAdministratifEtablissement, codePostalEtablissement
  FROM establishment_changes
),
k AS (SELECT siret, received AS known, lead(received) OVER (PARTITION BY siret ORDER BY received) AS next_known
      FROM (SELECT DISTINCT siret, received FROM m)),
v AS (SELECT m.*, known, next_known,
             lead(changed) OVER (PARTITION BY m.siret, known ORDER BY changed, change_id NULLS FIRST) AS valid_to
      FROM m JOIN k ON k.siret = m.siret AND m.received <= known),
s AS (SELECT *, CASE WHEN valid_to IS DISTINCT FROM lag(valid_to) OVER w OR lag(known) OVER w IS NULL THEN 1 ELSE 0 END AS starts
      FROM v WINDOW w AS (PARTITION BY siret, change_id ORDER BY known)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY siret, change_id ORDER BY known) AS period FROM s)
SELECT siret, change_id, nullif(changed, TIMESTAMP '0001-01-01') AS valid_from, valid_to,
       nullif(min(known), TIMESTAMP '0001-01-01') AS known_from,
       CASE WHEN count(next_known) = count(*) THEN max(next_known) END AS known_to, any_value(state), any_value(postcode)
FROM g WHERE valid_to IS DISTINCT FROM changed
GROUP BY siret, change_id, changed, valid_to, period
"""


# --- survival -------------------------------------------------------------------

# Straight from the definition: every closing duration is one factor.
CLOSURE_SURVIVAL_CURVES = f"""
WITH d AS (
  SELECT substr(activitePrincipaleEtablissement, 1, 2) AS division, etatAdministratifEtablissement AS state,
         {_lenient_date("dateCreationEtablissement")} AS created,
         CASE WHEN etatAdministratifEtablissement = 'F' THEN {_lenient_date("dateDebut")} END AS ended
  FROM establishments
),
s AS (
  SELECT division, coalesce(ended <= DATE '2026-01-01', false) AS closed,
         least(coalesce(ended, DATE '2026-01-01'), DATE '2026-01-01') - created AS days
  FROM d WHERE created <= DATE '2026-01-01' AND (state = 'A' OR (state = 'F' AND ended >= created))
),
t AS (
  SELECT a.division, a.days, 1 - sum(CAST(b.closed AND b.days = a.days AS INT)) / count(*) AS factor
  FROM (SELECT DISTINCT division, days FROM s) a JOIN s b ON b.division IS NOT DISTINCT FROM a.division AND b.days >= a.days
  GROUP BY a.division, a.days
),
y AS (SELECT division, years, count(*) AS at_risk FROM s, range(1, 500) r(years) WHERE days >= 365.25 * years GROUP BY division, years)
SELECT y.division, CAST(years AS INT) AS years, at_risk, coalesce(product(factor), 1) AS survival
FROM y LEFT JOIN t ON t.division IS NOT DISTINCT FROM y.division AND t.days <= 365.25 * years
GROUP BY y.division, years, at_risk
"""


# --- alerts over two messages -----------------------------------------------------

_FEED_ADDRESS = f"""CASE WHEN libelleVoieEtablissement IS NOT NULL AND codePostalEtablissement IS NOT NULL THEN
    concat_ws(' ', {_squeezed("numeroVoieEtablissement")}, {_squeezed("libelleVoieEtablissement")},
              {_strip("codePostalEtablissement")}) END"""

STREAM_TAKEOVER_ALERTS = f"""
WITH f AS (SELECT *, {_FEED_ADDRESS} AS address_key FROM {_FEED})
SELECT c.change_id AS closed_change_id, o.change_id AS opened_change_id, c.siret AS closed_siret, o.siret AS opened_siret,
       c.changed_at AS closed_at, o.changed_at AS opened_at
FROM f c JOIN f o ON c.address_key = o.address_key AND c.siren <> o.siren
  AND o.changed_at BETWEEN c.changed_at AND c.changed_at + INTERVAL 30 DAYS
WHERE c.change_kind = 'fermeture' AND o.change_kind = 'creation'
"""

STREAM_REOPENING_WATCH = f"""
WITH f AS (SELECT * FROM {_FEED})
SELECT change_id, siret, changed_at AS closed_at, changed_at + INTERVAL 7 DAYS AS deadline
FROM f c
WHERE change_kind = 'fermeture' AND changed_at + INTERVAL 7 DAYS <= (SELECT max(changed_at) FROM f)
  AND siret IN (SELECT siret FROM geolocations WHERE epsg = '2154' AND {_IS_ZONE.format(x="plg_qp24")})
  AND NOT EXISTS (SELECT 1 FROM f o WHERE o.siret = c.siret AND o.etatAdministratifEtablissement = 'A'
                  AND o.changed_at > c.changed_at AND o.changed_at <= c.changed_at + INTERVAL 7 DAYS)
"""


# --- combinations -------------------------------------------------------------------

_ACTIVE_DEPARTMENTS = f"""
  SELECT DISTINCT siren, CASE WHEN p LIKE '97%' THEN substr(p, 1, 3) ELSE substr(p, 1, 2) END AS d
  FROM (SELECT siren, {_strip("codePostalEtablissement")} AS p FROM establishments WHERE etatAdministratifEtablissement = 'A')
  WHERE p IS NOT NULL"""

# Exact numbers; those of the job are estimates.
LEGAL_UNITS_IN_BOTH = f"""
WITH m AS ({_ACTIVE_DEPARTMENTS}), n AS (SELECT d, count(*) AS units FROM m GROUP BY d),
s AS (SELECT a.d AS a, b.d AS b, count(*) AS shared FROM m a JOIN m b ON a.siren = b.siren AND a.d < b.d GROUP BY 1, 2)
SELECT x.d AS departement_a, y.d AS departement_b, coalesce(shared, 0) AS shared, x.units + y.units - coalesce(shared, 0) AS all_units
FROM n x JOIN n y ON x.d < y.d LEFT JOIN s ON s.a = x.d AND s.b = y.d
"""


# --- releases behind a safety gate ----------------------------------------------------

_GATE_COUNTS = "departement, count(DISTINCT siret) AS sites, count(DISTINCT siret) FILTER (is_qpv) AS zoned"

GUARDED_MONTHLY_RELEASE = f"""
WITH p AS ({DEPARTMENT_PARTITIONED_REGISTER}),
n AS ({_on_merged_stock(DEPARTMENT_PARTITIONED_REGISTER)}),
held AS (
  SELECT a.departement FROM (SELECT {_GATE_COUNTS} FROM p GROUP BY departement) a
  LEFT JOIN (SELECT {_GATE_COUNTS} FROM n GROUP BY departement) b ON a.departement IS NOT DISTINCT FROM b.departement
  WHERE coalesce(b.sites, 0) < 0.95 * a.sites OR coalesce(b.zoned, 0) < 0.95 * a.zoned
)
SELECT departement, 'previous' AS release, p.* EXCLUDE (departement) FROM p
WHERE EXISTS (SELECT 1 FROM held WHERE held.departement IS NOT DISTINCT FROM p.departement)
UNION ALL
SELECT departement, 'new' AS release, n.* EXCLUDE (departement) FROM n
WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.departement IS NOT DISTINCT FROM n.departement)
"""
