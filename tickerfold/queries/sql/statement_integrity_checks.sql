SELECT * FROM (
    SELECT symbol, date, 'gross_profit' AS rule, grossprofit AS reported, revenue - costofrevenue AS expected
    FROM {{kept income_statements}}
    UNION ALL SELECT symbol, date, 'operating_income', operatingincome, grossprofit - operatingexpenses
    FROM {{kept income_statements}}
    UNION ALL SELECT symbol, date, 'balance', totalassets, totalliabilities + totalstockholdersequity
    FROM {{kept balance_sheets}}
    UNION ALL SELECT symbol, date, 'total_debt', totaldebt, shorttermdebt + longtermdebt
    FROM {{kept balance_sheets}}
    UNION ALL SELECT symbol, date, 'free_cash_flow', freecashflow, cashfromoperations - abs(capitalexpenditure)
    FROM {{kept cash_flow_statements}}
    UNION ALL SELECT symbol, date, 'enterprise_value', enterprisevalue,
        marketcapitalization + addtotaldebt - minuscashandcashequivalents
    FROM {{kept enterprise_values}}
)
WHERE abs(reported - expected) > 0.01 * greatest(abs(reported), abs(expected))
