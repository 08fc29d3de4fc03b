-- Spark's hash (Murmur3 x86_32, seed 42) of 22-character ASCII track ids, in
-- 32-bit steps: five 4-byte little-endian words, then each of the last two bytes.
WITH ids AS (SELECT DISTINCT track_id FROM track_rows WHERE track_id IS NOT NULL),
h0 AS (SELECT track_id, CAST(42 AS HUGEINT) AS h, CAST(ascii(substr(track_id, 1, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 2, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 3, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 4, 1)) AS HUGEINT) * 16777216 AS w0, CAST(ascii(substr(track_id, 5, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 6, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 7, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 8, 1)) AS HUGEINT) * 16777216 AS w1, CAST(ascii(substr(track_id, 9, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 10, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 11, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 12, 1)) AS HUGEINT) * 16777216 AS w2, CAST(ascii(substr(track_id, 13, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 14, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 15, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 16, 1)) AS HUGEINT) * 16777216 AS w3, CAST(ascii(substr(track_id, 17, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 18, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 19, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 20, 1)) AS HUGEINT) * 16777216 AS w4, CAST(ascii(substr(track_id, 21, 1)) AS HUGEINT) AS w5, CAST(ascii(substr(track_id, 22, 1)) AS HUGEINT) AS w6 FROM ids),
h0a AS (SELECT track_id, h, w1, w2, w3, w4, w5, w6, ((((w0 * 3432918353) % 4294967296) << 15) | (((w0 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h0),
h0b AS (SELECT track_id, w1, w2, w3, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h0a),
h0c AS (SELECT track_id, w1, w2, w3, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h0b),
h1a AS (SELECT track_id, h, w2, w3, w4, w5, w6, ((((w1 * 3432918353) % 4294967296) << 15) | (((w1 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h0c),
h1b AS (SELECT track_id, w2, w3, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h1a),
h1c AS (SELECT track_id, w2, w3, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h1b),
h2a AS (SELECT track_id, h, w3, w4, w5, w6, ((((w2 * 3432918353) % 4294967296) << 15) | (((w2 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h1c),
h2b AS (SELECT track_id, w3, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h2a),
h2c AS (SELECT track_id, w3, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h2b),
h3a AS (SELECT track_id, h, w4, w5, w6, ((((w3 * 3432918353) % 4294967296) << 15) | (((w3 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h2c),
h3b AS (SELECT track_id, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h3a),
h3c AS (SELECT track_id, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h3b),
h4a AS (SELECT track_id, h, w5, w6, ((((w4 * 3432918353) % 4294967296) << 15) | (((w4 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h3c),
h4b AS (SELECT track_id, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h4a),
h4c AS (SELECT track_id, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h4b),
h5a AS (SELECT track_id, h, w6, ((((w5 * 3432918353) % 4294967296) << 15) | (((w5 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h4c),
h5b AS (SELECT track_id, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h5a),
h5c AS (SELECT track_id, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h5b),
h6a AS (SELECT track_id, h, ((((w6 * 3432918353) % 4294967296) << 15) | (((w6 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h5c),
h6b AS (SELECT track_id, xor(h, (k * 461845907) % 4294967296) AS h FROM h6a),
h6c AS (SELECT track_id, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h6b),
hf1 AS (SELECT track_id, xor(h, 22) AS h FROM h6c),
hf2 AS (SELECT track_id, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM hf1),
hf3 AS (SELECT track_id, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM hf2),
hf4 AS (SELECT track_id, xor(h, h >> 16) AS h FROM hf3),
hids AS (SELECT track_id, CAST(abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 2147483648 AS INTEGER) AS item_id_int FROM hf4),
husers AS (SELECT track_id, item_id_int, CAST(item_id_int % 100000 AS INTEGER) AS user_id FROM hids)
SELECT track_id, item_id_int, user_id FROM husers
