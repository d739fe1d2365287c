-- Groups of points with ten or more points within 200 m, chained by distances up to 200 m.
WITH RECURSIVE valid AS (
  SELECT geotag_id, user_id, lat, lon, radians(lat) AS phi, radians(lon) AS lambda
  FROM geotags WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), near AS (
  SELECT a.geotag_id AS a, b.geotag_id AS b FROM valid a JOIN valid b ON abs(a.lat - b.lat) < 0.002
  WHERE 2 * 6371000 * asin(least(1, sqrt(sin((a.phi - b.phi) / 2) ** 2
        + cos(a.phi) * cos(b.phi) * sin((a.lambda - b.lambda) / 2) ** 2))) <= 200
), dense AS (
  SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 10
), links AS (
  SELECT a, b FROM near WHERE a IN (FROM dense) AND b IN (FROM dense)
), reached AS (
  SELECT id, id AS place FROM dense
  UNION
  SELECT l.b, r.place FROM reached r JOIN links l ON l.a = r.id WHERE r.place < l.b
), placed AS (
  SELECT id, min(place) AS place FROM reached GROUP BY id
)
SELECT p.place AS place_id, any_value(f.lat) AS lat, any_value(f.lon) AS lon,
       count(*) AS points, count(DISTINCT v.user_id) AS authors
FROM placed p JOIN valid v ON v.geotag_id = p.id JOIN valid f ON f.geotag_id = p.place
GROUP BY p.place
