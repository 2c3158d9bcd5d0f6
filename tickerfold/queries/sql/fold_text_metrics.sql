SELECT symbol, date, metric_type, period, fiscalyear, fiscalquarter, title, content,
    concat_ws('|', 'category=' || category, 'data_source=' || data_source, 'publisher=' || publisher,
        'quarter=' || quarter, 'source=' || source, 'url=' || url, 'year=' || year) AS metadata
FROM {{documents}}
