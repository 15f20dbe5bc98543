from spark_valuation.cli import main

if __name__ == "__main__":
    main()
