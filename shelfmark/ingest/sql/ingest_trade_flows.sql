WITH named AS (
    SELECT file_id, record_no, record, json_exists(record, '$.period') AS ours,
           record -> if(ours, 'trade_value_gbp', 'Value') AS amount,
           record -> if(ours, 'net_quantity_kg', 'NetMass') AS mass
    FROM {{json_records}}
    WHERE source = 'trade' AND NOT (layout = 'keyed' AND region IS NULL)
)
SELECT file_id, record_no, record ->> if(ours, 'period', 'MonthId') AS period,
       record ->> if(ours, 'hs_code', 'CommodityId') AS hs_code, record ->> 'hs_description' AS hs_description,
       record ->> if(ours, 'flow', 'FlowTypeId') AS flow,
       record ->> if(ours, 'trade_partner_country', 'CountryId') AS trade_partner_country,
       CASE WHEN json_type(amount) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN amount::DOUBLE END AS trade_value_gbp,
       CASE WHEN json_type(mass) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN mass::DOUBLE END AS net_quantity_kg
FROM named
