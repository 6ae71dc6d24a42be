"""The device queries in DuckDB SQL."""

from quotabook.queries.common_sql import LOOKUP_USER_IDS, count_owned_devices

DEVICE_DETAILS = """
WITH viewers AS (
    SELECT deviceid, count(*) AS grants, string_agg(name, ', ' ORDER BY name) AS names
    FROM device_access LEFT JOIN users ON id = userid
    GROUP BY deviceid
)
SELECT deviceid, d.name AS device_name, d.uniqueid, d.status AS device_status, d.disabled, ownerid,
       u.name AS owner_name, u.email AS owner_email, coalesce(grants, 0) AS users_with_access,
       names AS shared_with, created_at AS owned_since, transferred_from
FROM device_ownership LEFT JOIN viewers USING (deviceid)
JOIN devices d ON d.id = deviceid
JOIN users u ON u.id = ownerid
"""

DEVICES_BY_OWNER = f"""
SELECT deviceid, ownerid, device_name, uniqueid, device_status, users_with_access, shared_with
FROM ({DEVICE_DETAILS})
WHERE ownerid IN {LOOKUP_USER_IDS}
"""

SHARED_DEVICES = f"""
SELECT deviceid, device_name, owner_name, users_with_access, shared_with
FROM ({DEVICE_DETAILS})
WHERE users_with_access > 1
"""

ORPHAN_DEVICES = """
SELECT id AS deviceid, name, uniqueid, status
FROM devices
WHERE id NOT IN (SELECT deviceid FROM device_ownership)
"""

OWNER_RANKING = """
SELECT ownerid, email, name, count(*) AS devices_owned
FROM device_ownership JOIN users ON id = ownerid
GROUP BY ALL
"""

OWNED_VS_ACCESSIBLE = f"""
SELECT u.id AS userid, u.email, {count_owned_devices("u.id")} AS owned,
       (SELECT count(*) FROM device_access a WHERE a.userid = u.id) AS accessible
FROM users u
"""

DEVICE_VIEWERS = """
SELECT deviceid, userid, d.name AS device_name, ownerid, v.name AS viewer_name, v.email AS viewer_email,
       userid = ownerid AS is_owner, count(*) AS grants
FROM device_access JOIN device_ownership USING (deviceid)
JOIN devices d ON d.id = deviceid JOIN users v ON v.id = userid
WHERE ownerid IN (SELECT id FROM users)
GROUP BY ALL
"""
