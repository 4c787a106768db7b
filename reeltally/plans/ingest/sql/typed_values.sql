-- Each resolved record, with every stage of reading its numbers and its date.
-- uses: resolve_order_fields
WITH stripped AS (
    SELECT *, list_transform(
        [amount_text, boxes_text, routers_text, date_text, coalesce(code_text, '')],
        lambda text: regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    ) AS texts
    FROM resolve_order_fields
),
split AS (
    SELECT
        *,
        list_transform(texts, lambda text: if(
            regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE), NULL
        )) AS numbers,
        regexp_extract(
            texts[4],
            '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?:(:\d\d)(?:\.\d+)?)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']
        ) AS iso
    FROM stripped
)
SELECT
    * EXCLUDE (texts, numbers, iso),
    texts[5] AS order_code,
    numbers[1] AS amount,
    try_cast(trunc(coalesce(numbers[2], 0) + coalesce(numbers[3], 0)) AS INT) AS device_count,
    CASE
        WHEN numbers[4] > 1e12 AND numbers[4] < 9223372800000
            THEN epoch_ms(floor(numbers[4] / 1000)::BIGINT * 1000)
        WHEN numbers[4] > 1e9 AND numbers[4] < 9223372800
            THEN epoch_ms(floor(numbers[4])::BIGINT * 1000)
    END AS epoch_instant,
    CASE
        WHEN iso.day <> '' THEN
            try_strptime(
                trim(iso.day || ' ' || iso.clock || iso.seconds),
                ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']
            ) - to_minutes(coalesce(
                try_cast(iso.sign || iso.hours AS INT) * 60
                    + try_cast(iso.sign || iso.minutes AS INT),
                0
            ))
        WHEN regexp_full_match(
            texts[4], '\d\d?(/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}( \d\d?:\d\d(:\d\d)?)?'
        ) THEN try_strptime(
            translate(texts[4], '-.', '//'), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']
        )
    END AS text_instant
FROM split
